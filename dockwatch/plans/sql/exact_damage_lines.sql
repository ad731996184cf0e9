WITH legacy (routing_code, label) AS (
    -- What the reason codes meant before they were reassigned.
    VALUES ('11', 'Arrived Wet-unsaleable *'), ('12', 'Infested/Pests *'), ('13', 'DMG TRL/SKID'),
           ('14', 'REWORK REQD'), ('15', 'MISS/INCOMP'), ('16', 'RIP/TEAR/DENT'),
           ('17', 'EXPIRY/DATE')
),
lines AS (
    SELECT * EXCLUDE (tran_log_id, tran_type, loaded_ts, tran_qty, cost),
           sum(tran_qty)::BIGINT AS total_units, sum(cost) AS damage_cost
    FROM {matched_damage}
    GROUP BY ALL
)
SELECT lines.* EXCLUDE (routing_code, description), coalesce(label, description) AS damage_type
FROM lines
LEFT JOIN legacy ON legacy.routing_code = lines.routing_code AND start_tran_date < DATE '2021-01-04'
