WITH running AS (
    SELECT *, sum(damage_cost) OVER (
        PARTITION BY wh_id, po_number, item_number, start_tran_date_time ORDER BY loaded_ts
    ) AS cost_so_far
    FROM {priced_findings}
), incidents AS (
    SELECT wh_id, po_number, item_number, start_tran_date_time,
           sum(damage_cost)::DOUBLE AS total_damage_cost,
           min(loaded_ts) FILTER (cost_so_far > 1000) AS logged_ts
    FROM running GROUP BY ALL HAVING sum(damage_cost) > 1000
), timed AS (
    SELECT *,
           (SELECT min(document_ready_to_reconcile_dttm) FROM po_headers
            WHERE document_number = po_number
              AND document_ready_to_reconcile_dttm >= '2024-01-01') AS ready_ts,
           (SELECT min(document_order_dttm) FROM po_lines
            WHERE product_part_number = item_number AND unit_cost IS NOT NULL) AS priced_ts
    FROM incidents
)
SELECT *, greatest(logged_ts, ready_ts, priced_ts) AS alertable_ts,
       CASE alertable_ts WHEN logged_ts THEN 'log' WHEN ready_ts THEN 'order' ELSE 'price' END
           AS waited_for,
       alertable_ts > start_tran_date_time + INTERVAL 24 HOURS AS missed_window
FROM timed
