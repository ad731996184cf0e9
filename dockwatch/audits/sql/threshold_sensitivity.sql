SELECT threshold, lookback_hours,
       count(*) FILTER (cost > threshold) AS alerts,
       count(DISTINCT wh_id) FILTER (cost > threshold) AS sites,
       coalesce(sum(cost) FILTER (cost > threshold), 0)::DOUBLE AS alert_cost,
       alert_cost / (sum(cost) FILTER (cost > 0))::DOUBLE AS cost_share
FROM (
    SELECT threshold, unnest([1, 24, 168, 720]) AS lookback_hours
    FROM unnest([250, 500, 1000, 2500, 5000]) thresholds (threshold)
)
LEFT JOIN {priced_incidents}
    ON start_tran_date_time >= TIMESTAMP '2024-03-20 14:00:00' - to_hours(lookback_hours)
GROUP BY threshold, lookback_hours
