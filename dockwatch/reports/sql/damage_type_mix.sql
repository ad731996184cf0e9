SELECT * EXCLUDE (cost), cost::DOUBLE AS damage_cost,
       line_count / sum(line_count) OVER (PARTITION BY wh_id) AS line_share,
       (rank() OVER (PARTITION BY wh_id ORDER BY cost DESC))::INT AS cost_rank
FROM (
    SELECT wh_id, damage_type, count(*) AS line_count,
           coalesce(sum(total_units), 0)::BIGINT AS total_units,
           coalesce(sum(damage_cost), 0) AS cost
    FROM {exact_damage_lines}
    GROUP BY ALL
)
