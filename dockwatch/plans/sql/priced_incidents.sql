SELECT wh_id, po_number, item_number, start_tran_date_time,
       sum(tran_qty)::BIGINT AS units, sum(damage_cost) AS cost
FROM {priced_findings}
GROUP BY ALL
