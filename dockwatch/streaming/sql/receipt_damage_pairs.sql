SELECT DISTINCT damage.tran_log_id AS damage_id, receipt.tran_log_id AS receipt_id,
       wh_id, control_number AS po_number, item_number,
       damage.start_tran_date_time AS damage_ts, receipt.start_tran_date_time AS receipt_ts,
       receipt.tran_qty AS received_units
FROM (FROM tran_log WHERE tran_type = '183') damage
JOIN (FROM tran_log WHERE tran_type = '151') receipt USING (wh_id, control_number, item_number)
WHERE receipt_ts BETWEEN damage_ts - INTERVAL 2 HOUR AND damage_ts
