SELECT * REPLACE (
    CASE
        WHEN NOT email_notified AND total_damage_cost >= 1000
         AND inserted_ts <= TIMESTAMP '2024-03-19 12:00:00' THEN true
        ELSE email_notified
    END AS email_notified
)
FROM alert_ledger
