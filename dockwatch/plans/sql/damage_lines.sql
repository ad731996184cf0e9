SELECT * REPLACE (damage_cost::DOUBLE AS damage_cost) FROM {exact_damage_lines}
