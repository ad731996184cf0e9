SELECT * REPLACE (unit_cost::DOUBLE AS unit_cost, damage_cost::DOUBLE AS damage_cost)
FROM {priced_findings}
