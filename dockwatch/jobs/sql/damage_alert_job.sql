SELECT * REPLACE (
    if(NOT email_notified AND total_damage_cost >= 1000, true, email_notified) AS email_notified
)
FROM (FROM alert_ledger UNION ALL BY NAME FROM {ledger_insert_new})
