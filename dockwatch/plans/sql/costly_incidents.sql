SELECT * EXCLUDE (tran_log_id, tran_type, loaded_ts, routing_code, description, tran_qty, cost),
       sum(tran_qty)::BIGINT AS total_units, sum(cost)::DOUBLE AS total_damage_cost
FROM {matched_damage}
WHERE start_tran_date_time IS NOT NULL
GROUP BY ALL
HAVING sum(cost) > 1000
