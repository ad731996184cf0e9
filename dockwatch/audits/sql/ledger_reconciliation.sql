WITH recorded AS (
    FROM alert_ledger
    QUALIFY 1 = row_number() OVER (
        PARTITION BY wh_id, po_number, item_number, start_tran_date_time
        ORDER BY inserted_ts, total_damage_cost, total_units
    )
)
SELECT wh_id, po_number, item_number, start_tran_date_time,
       CASE WHEN total_units IS NULL THEN 'missing'
            WHEN units IS NULL THEN 'ledger_only'
            WHEN total_units = units AND abs(total_damage_cost - cost::DOUBLE) < 0.005 THEN 'same'
            ELSE 'changed' END AS status,
       total_units AS ledger_units, total_damage_cost AS ledger_cost,
       units AS current_units, cost::DOUBLE AS current_cost
FROM recorded
FULL JOIN (FROM {priced_incidents} WHERE cost > 1000)
    USING (wh_id, po_number, item_number, start_tran_date_time)
