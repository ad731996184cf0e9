SELECT log.* RENAME (control_number AS po_number),
       (SELECT min(vendor_key) FROM po_headers WHERE document_number = control_number) AS vendor_key
FROM tran_log log
SEMI JOIN warehouses site ON site.wh_id = log.wh_id AND site.type = 'FC'
SEMI JOIN po_headers header
    ON header.document_number = log.control_number
   AND header.document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01'
WHERE contains(control_number, 'RS')
  AND item_number IS NOT NULL AND tran_qty IS NOT NULL AND start_tran_date_time IS NOT NULL
