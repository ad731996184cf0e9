WITH findings AS (
    SELECT *, start_tran_date_time > INTERVAL 30 MINUTE + lag(start_tran_date_time) OVER (
        PARTITION BY wh_id, po_number ORDER BY start_tran_date_time
    ) AS after_pause
    FROM {priced_findings}
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY wh_id, po_number ORDER BY start_tran_date_time
    ) AS session
    FROM findings
)
SELECT wh_id, po_number, min(start_tran_date_time) AS session_start,
       max(start_tran_date_time) AS session_end, count(*) AS damage_rows,
       sum(tran_qty)::BIGINT AS damaged_units, coalesce(sum(damage_cost), 0)::DOUBLE AS damage_cost
FROM numbered
GROUP BY wh_id, po_number, session
