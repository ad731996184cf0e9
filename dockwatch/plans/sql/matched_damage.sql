-- One row for every combination of a damage row and the lookup rows that it matches.
SELECT log.* RENAME (control_number AS po_number), reason.description,
       log.tran_qty * price.unit_cost AS cost, fiscal.* EXCLUDE (common_date_dttm)
FROM (FROM tran_log WHERE tran_type = '183' AND contains(control_number, 'RS')) log
JOIN warehouses site ON site.wh_id = log.wh_id AND site.type = 'FC'
JOIN reasons reason ON reason.reason_id = log.routing_code AND reason.type = 'RECEIPT DAMAGED'
JOIN po_headers header
    ON header.document_number = log.control_number
   AND header.document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01'
LEFT JOIN {product_dim} product
    ON product.item_number = log.item_number AND product.wh_id = log.wh_id
LEFT JOIN {exact_latest_costs} price ON price.product_part_number = log.item_number
LEFT JOIN fiscal_calendar fiscal ON fiscal.common_date_dttm = log.start_tran_date_time::DATE
