SELECT *, count(*) OVER () AS recent_rows,
       (SELECT coalesce(sum(total_damage_cost::DECIMAL(38, 2)), 0)::DOUBLE FROM {damage_alerts})
           AS staged_cost
FROM (FROM alert_ledger UNION ALL BY NAME FROM {ledger_insert_new})
WHERE start_tran_date_time >= TIMESTAMP '2024-03-20 13:55:00'
