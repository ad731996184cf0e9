SELECT wh_id, (count(*) FILTER (pending) + 19) // 20 AS digests,
       count(*) FILTER (pending) AS listed_rows,
       coalesce(sum(total_damage_cost) FILTER (pending), 0) AS listed_cost,
       count(*) FILTER (email_notified OR pending) AS notified_rows,
       count(*) FILTER (NOT email_notified AND NOT pending) AS unnotified_rows,
       count(*) FILTER (email_notified IS NULL) AS unknown_rows
FROM (SELECT *, NOT email_notified AND total_damage_cost >= 1000 AS pending FROM alert_ledger)
GROUP BY ALL
