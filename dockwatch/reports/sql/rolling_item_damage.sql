SELECT DISTINCT item_number, start_tran_date_time, count(*) OVER last_day AS window_rows,
       (sum(tran_qty) OVER last_day)::BIGINT AS window_units,
       (sum(damage_cost) OVER last_day)::DOUBLE AS window_cost
FROM {priced_findings}
WINDOW last_day AS (
    PARTITION BY item_number ORDER BY start_tran_date_time
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW
)
