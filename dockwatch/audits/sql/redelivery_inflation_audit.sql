SELECT wh_id, po_number, item_number, start_tran_date_time,
       count(*) FILTER (delivery > 1) AS extra_copies,
       sum(damage_cost)::DOUBLE AS delivered_cost,
       (sum(damage_cost) FILTER (delivery = 1))::DOUBLE AS booked_cost,
       if(delivered_cost > 1000, 'false_alert', 'hidden_alert') AS effect
FROM (SELECT *, row_number() OVER (PARTITION BY tran_log_id) AS delivery FROM {priced_findings})
GROUP BY wh_id, po_number, item_number, start_tran_date_time
HAVING (delivered_cost > 1000) <> (booked_cost > 1000)
