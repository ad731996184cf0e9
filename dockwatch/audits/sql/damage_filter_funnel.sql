SELECT wh_id, outcome, count(*) AS row_count, coalesce(sum(tran_qty), 0)::BIGINT AS total_units
FROM (
    SELECT wh_id, tran_qty, CASE
        WHEN contains(control_number, 'RS') IS NOT TRUE THEN 'po_pattern'
        WHEN NOT EXISTS (FROM warehouses site WHERE site.wh_id = log.wh_id) THEN 'site_unknown'
        WHEN NOT EXISTS (FROM warehouses site WHERE site.wh_id = log.wh_id AND type = 'FC')
            THEN 'site_type'
        WHEN NOT EXISTS (FROM reasons WHERE reason_id = routing_code) THEN 'reason_unknown'
        WHEN NOT EXISTS (FROM reasons WHERE reason_id = routing_code AND type = 'RECEIPT DAMAGED')
            THEN 'reason_type'
        WHEN NOT EXISTS (FROM po_headers WHERE document_number = control_number)
            THEN 'header_missing'
        WHEN NOT EXISTS (
            FROM po_headers
            WHERE document_number = control_number
              AND document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01'
        ) THEN 'not_ready'
        ELSE 'passed'
    END AS outcome
    FROM tran_log log
    WHERE tran_type = '183'
)
GROUP BY ALL
