WITH days AS (
    SELECT wh_id, first_received_ts::DATE AS receipt_date, count(*) AS line_count,
           count(*) FILTER (damage_rows > 0) AS damaged_lines
    FROM {priced_delivery_lines}
    GROUP BY ALL
),
baselines AS (
    SELECT days.*, coalesce(sum(earlier.line_count), 0)::BIGINT AS baseline_lines,
           sum(earlier.damaged_lines) / sum(earlier.line_count) AS baseline_rate
    FROM days
    LEFT JOIN days earlier
        ON earlier.wh_id = days.wh_id AND days.receipt_date - earlier.receipt_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / line_count) AS upper_limit,
       (baseline_lines >= 30 AND damaged_lines / line_count - upper_limit > 1e-9) AS is_spike
FROM baselines
