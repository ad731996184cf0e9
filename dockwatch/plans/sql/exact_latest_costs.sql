SELECT DISTINCT product_part_number, unit_cost::DECIMAL(20, 2) AS unit_cost,
       document_order_dttm AS max_date
FROM po_lines
WHERE product_part_number IS NOT NULL
QUALIFY document_order_dttm = max(document_order_dttm) OVER (PARTITION BY product_part_number)
