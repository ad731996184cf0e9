SELECT start_tran_date_time::DATE AS event_date,
       CASE WHEN start_tran_date_time IS NULL THEN 'no_time'
            WHEN wh_id || control_number || item_number || tran_type IS NULL THEN 'no_key'
            WHEN tran_qty IS NULL THEN 'no_quantity'
            ELSE 'landed' END AS outcome,
       count(*) AS row_count, coalesce(sum(tran_qty), 0)::BIGINT AS total_units
FROM (SELECT DISTINCT ON (tran_log_id) * FROM tran_log)
GROUP BY ALL
