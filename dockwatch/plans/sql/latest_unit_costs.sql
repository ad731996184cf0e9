SELECT * REPLACE (unit_cost::DOUBLE AS unit_cost) FROM {exact_latest_costs}
