WITH items AS (
    SELECT item_number, count(*) AS damage_rows, sum(tran_qty)::BIGINT AS damaged_units,
           max(start_tran_date_time) AS last_damage_ts
    FROM {priced_findings}
    WHERE unit_cost IS NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT CASE WHEN count(*) = 0 THEN 'never_ordered'
                    WHEN count(document_order_dttm) = 0 THEN 'undated'
                    ELSE 'latest_cost_null' END
        FROM po_lines WHERE product_part_number = item_number) AS cause,
       (damaged_units * (
           SELECT max(product_unit_cost) FROM product_master WHERE product_part_number = item_number
       ))::DOUBLE AS list_value
FROM items
