SELECT wh_id, po_number, item_number, total_units, total_damage_cost FROM {pending_alerts}
