SELECT product_part_number, max_date, max(unit_cost) AS unit_cost, count(unit_cost) AS tied_costs
FROM {latest_unit_costs}
GROUP BY ALL
