SELECT pending_rows, pending_cost,
       format('${:,}.{:02d}', cents // 100, cents % 100) AS pending_cost_text
FROM (
    SELECT count(*) AS pending_rows, coalesce(sum(total_damage_cost), 0) AS pending_cost,
           coalesce(sum(cents), 0)::BIGINT AS cents
    FROM {rendered_alerts}
)
