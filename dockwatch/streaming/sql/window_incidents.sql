SELECT DISTINCT wh_id, po_number, item_number, start_tran_date_time
FROM {priced_findings}
WHERE start_tran_date_time >= TIMESTAMP '2024-03-19 14:00:00'
