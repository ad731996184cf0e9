SELECT DISTINCT ON (wh_id, po_number) wh_id, po_number, loaded_ts AS crossed_ts,
       cost::DOUBLE AS cost_at_crossing, rows_at_crossing, total::DOUBLE AS final_cost
FROM (
    SELECT *, sum(damage_cost) OVER so_far AS cost, count(*) OVER so_far AS rows_at_crossing,
           sum(damage_cost) OVER (PARTITION BY wh_id, po_number) AS total
    FROM {priced_findings}
    WHERE damage_cost IS NOT NULL
    WINDOW so_far AS (PARTITION BY wh_id, po_number ORDER BY loaded_ts)
)
WHERE cost > 1000
ORDER BY wh_id, po_number, loaded_ts
