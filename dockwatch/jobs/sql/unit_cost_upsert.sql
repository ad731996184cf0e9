SELECT costs.*,
       CASE WHEN first_order >= TIMESTAMP '2024-03-01' THEN 'inserted'
            WHEN max_date >= TIMESTAMP '2024-03-01' THEN 'updated'
            ELSE 'kept' END AS change_type
FROM {latest_unit_costs} costs
JOIN (
    SELECT product_part_number, min(document_order_dttm) AS first_order FROM po_lines GROUP BY ALL
) USING (product_part_number)
