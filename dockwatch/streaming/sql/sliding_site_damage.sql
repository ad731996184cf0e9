SELECT wh_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS damage_rows,
       sum(tran_qty)::BIGINT AS damaged_units, coalesce(sum(damage_cost), 0)::DOUBLE AS damage_cost
FROM (
    SELECT *, date_trunc('hour', start_tran_date_time) - to_hours(unnest(range(24))) AS window_start
    FROM {priced_findings}
)
GROUP BY ALL
