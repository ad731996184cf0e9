SELECT lookup_name, key_value, key_site, count(*) AS match_count
FROM (
    SELECT 'warehouses', wh_id, '' FROM warehouses WHERE type = 'FC'
    UNION ALL SELECT 'reasons', reason_id, '' FROM reasons WHERE type = 'RECEIPT DAMAGED'
    UNION ALL SELECT 'po_headers', document_number, '' FROM po_headers
        WHERE document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01'
    UNION ALL SELECT 'latest_unit_costs', product_part_number, '' FROM {exact_latest_costs}
    UNION ALL SELECT 'product_dim', item_number, wh_id FROM {product_dim}
) entries (lookup_name, key_value, key_site)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
