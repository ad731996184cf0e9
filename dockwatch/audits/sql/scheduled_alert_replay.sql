WITH findings AS MATERIALIZED {priced_findings},
runs AS (
    -- Every hourly run from before an incident's first row arrived until after its last one.
    SELECT wh_id, po_number, item_number, start_tran_date_time,
           unnest(generate_series(
               date_trunc('hour', min(loaded_ts)), max(loaded_ts) + INTERVAL 1 HOUR, INTERVAL 1 HOUR
           )) AS recorded_ts
    FROM findings
    GROUP BY 1, 2, 3, 4
),
over_threshold AS (
    SELECT runs.*, sum(tran_qty)::BIGINT AS total_units,
           sum(damage_cost)::DOUBLE AS total_damage_cost
    FROM runs
    JOIN findings USING (wh_id, po_number, item_number, start_tran_date_time)
    WHERE loaded_ts <= recorded_ts AND start_tran_date_time >= recorded_ts - INTERVAL 24 HOUR
    GROUP BY ALL
    HAVING sum(damage_cost) > 1000
)
SELECT * FROM over_threshold
QUALIFY recorded_ts
    = min(recorded_ts) OVER (PARTITION BY wh_id, po_number, item_number, start_tran_date_time)
