SELECT row_number() OVER (
           ORDER BY start_tran_date_time DESC,
                    wh_id, po_number, item_number, total_damage_cost, total_units
       ) AS row_position,
       wh_id, po_number, item_number, start_tran_date_time, total_units, total_damage_cost
FROM alert_ledger
