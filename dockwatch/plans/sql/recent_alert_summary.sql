SELECT (SELECT count(*) FROM {recent_alert_job}) AS recent_rows,
       coalesce(sum(total_damage_cost::DECIMAL(38, 2)), 0)::DOUBLE AS staged_cost
FROM {damage_alerts}
