WITH known AS (
    SELECT 'wh_id' AS column_name, wh_id AS key FROM warehouses
    UNION SELECT 'control_number', document_number FROM po_headers
    UNION SELECT 'item_number', product_part_number FROM po_lines
    UNION SELECT 'item_number', product_part_number FROM product_master
), used AS (
    SELECT tran_log_id, 'wh_id' AS column_name, wh_id AS old_value FROM tran_log
    UNION SELECT tran_log_id, 'control_number', control_number FROM tran_log
    UNION SELECT tran_log_id, 'item_number', item_number FROM tran_log
), stray AS (
    FROM used ANTI JOIN known ON known.column_name = used.column_name AND key = old_value
    WHERE old_value IS NOT NULL
)
SELECT stray.*, count(key) AS candidates,
       CASE count(key) WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
       if(count(key) = 1, min(key), NULL) AS new_value
FROM stray
LEFT JOIN known ON known.column_name = stray.column_name
    AND translate(trim(key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
      = translate(trim(old_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY tran_log_id, stray.column_name, old_value
