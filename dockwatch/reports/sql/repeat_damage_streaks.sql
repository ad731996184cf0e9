SELECT vendor_key, wh_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day)::INT AS streak_days, count(*) AS damage_rows,
       coalesce(sum(damage_cost), 0)::DOUBLE AS damage_cost
FROM (
    SELECT *, start_tran_date_time::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY vendor_key, wh_id ORDER BY day))::INT AS streak
    FROM {priced_findings}
    WHERE vendor_key IS NOT NULL
)
GROUP BY vendor_key, wh_id, streak
HAVING streak_days >= 3
