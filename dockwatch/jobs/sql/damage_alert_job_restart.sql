WITH morning_log AS (FROM tran_log WHERE loaded_ts <= TIMESTAMP '2024-03-20 08:00:00'),
first_run AS (
    WITH tran_log AS (FROM morning_log)
    SELECT *, false AS email_notified, TIMESTAMP '2024-03-20 08:00:00' AS inserted_ts
    FROM {costly_incidents}
    ANTI JOIN alert_ledger USING (wh_id, po_number, item_number, start_tran_date_time)
    WHERE start_tran_date_time >= TIMESTAMP '2024-03-19 08:00:00'
),
second_run AS (
    FROM {ledger_insert_new}
    ANTI JOIN first_run USING (wh_id, po_number, item_number, start_tran_date_time)
)
SELECT * REPLACE (true AS email_notified)
FROM (FROM {pending_alerts} UNION ALL BY NAME FROM first_run UNION ALL BY NAME FROM second_run)
