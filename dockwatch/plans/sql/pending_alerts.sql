SELECT * FROM alert_ledger WHERE NOT email_notified AND total_damage_cost >= 1000
