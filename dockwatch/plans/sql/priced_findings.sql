SELECT finding.* EXCLUDE (tran_type), unit_cost, tran_qty * unit_cost AS damage_cost
FROM {usable_transactions} finding
SEMI JOIN reasons ON reason_id = routing_code AND reasons.type = 'RECEIPT DAMAGED'
LEFT JOIN (
    SELECT product_part_number, max(unit_cost) AS unit_cost FROM {exact_latest_costs} GROUP BY ALL
) ON product_part_number = item_number
WHERE tran_type = '183'
