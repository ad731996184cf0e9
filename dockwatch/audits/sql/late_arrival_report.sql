SELECT wh_id, load_date, count(*) AS row_count,
       count(*) FILTER (lag < 0) AS future_rows,
       count(*) FILTER (lag > 300) AS over_5_minutes,
       count(*) FILTER (lag > 86400) AS over_24_hours,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM (
    SELECT DISTINCT ON (tran_log_id) wh_id, loaded_ts::DATE AS load_date,
           floor((epoch_us(loaded_ts) - epoch_us(start_tran_date_time)) / 1e6)::BIGINT AS lag
    FROM tran_log
    WHERE tran_type = '183' AND start_tran_date_time IS NOT NULL
)
GROUP BY ALL
