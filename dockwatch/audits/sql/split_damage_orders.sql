SELECT wh_id, po_number, count(*) AS incidents, count(DISTINCT item_number) AS item_count,
       sum(cost)::DOUBLE AS total_damage_cost, max(cost)::DOUBLE AS largest_incident_cost,
       min(start_tran_date_time) AS first_ts, max(start_tran_date_time) AS last_ts
FROM {priced_incidents}
WHERE cost IS NOT NULL
GROUP BY ALL
HAVING sum(cost) > 1000 AND max(cost) <= 1000
