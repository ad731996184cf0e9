WITH prices AS (
    SELECT product_part_number, document_order_dttm AS valid_from, max(unit_cost) AS cost
    FROM po_lines
    WHERE product_part_number IS NOT NULL
      AND document_order_dttm IS NOT NULL
      AND unit_cost IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(cost) OVER (PARTITION BY product_part_number ORDER BY valid_from) AS previous
    FROM prices
    QUALIFY cost IS DISTINCT FROM previous
)
SELECT product_part_number, valid_from,
       lead(valid_from) OVER (PARTITION BY product_part_number ORDER BY valid_from) AS valid_to,
       cost::DOUBLE AS unit_cost, previous::DOUBLE AS previous_cost
FROM changes
