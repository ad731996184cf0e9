SELECT log.tran_log_id, log.control_number AS po_number,
       header.document_number IS NOT NULL AS header_found, header.vendor_key,
       holder.supplier_site_number IS NOT NULL AS rebate_active
FROM tran_log log
LEFT JOIN po_headers header ON header.document_number = log.control_number
LEFT JOIN {active_rebate_vendors} holder ON holder.supplier_site_number = header.vendor_key::VARCHAR
WHERE log.tran_type = '183'
