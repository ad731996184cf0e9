SELECT item_number, item_rank, cost::DOUBLE AS damage_cost,
       cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN cumulative - cost < 0.80 * total THEN 'A'
            WHEN cumulative - cost < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranked AS item_rank, sum(cost) OVER ranked AS cumulative,
           sum(cost) OVER () AS total
    FROM (SELECT item_number, sum(damage_cost) AS cost FROM {priced_findings} GROUP BY ALL)
    WHERE cost > 0
    WINDOW ranked AS (ORDER BY cost DESC, item_number)
)
