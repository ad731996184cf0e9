SELECT wh_id, start_tran_date_time::DATE AS event_date,
       CASE WHEN start_tran_date_time IS NULL THEN 'undated'
            WHEN start_tran_date_time + INTERVAL 24 HOUR < loaded_ts THEN 'late'
            ELSE 'on_time' END AS arrival,
       count(*) AS row_count, coalesce(sum(tran_qty), 0)::BIGINT AS total_units
FROM tran_log
WHERE tran_type = '183'
GROUP BY ALL
