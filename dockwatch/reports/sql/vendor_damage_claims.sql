WITH damage AS (
    SELECT vendor_key, po_number, item_number, sum(tran_qty)::BIGINT AS damaged_units
    FROM (SELECT DISTINCT ON (tran_log_id) * FROM {priced_findings})
    GROUP BY ALL
),
matched AS (
    SELECT damage.*, sum(ordered_qty)::BIGINT AS ordered_units,
           min(unit_cost) FILTER (unit_cost > 0) AS price
    FROM damage
    LEFT JOIN (SELECT DISTINCT * FROM po_lines)
        ON document_number = po_number AND product_part_number = item_number
    WHERE damaged_units > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (price),
       if(ordered_units > 0, least(damaged_units, ordered_units), NULL) AS claimed_units,
       price::DOUBLE AS lowest_cost, (claimed_units * price)::DOUBLE AS claim_amount
FROM matched
