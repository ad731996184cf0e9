SELECT wh_id, financial_calendar_reporting_year, financial_calendar_reporting_period,
       start_tran_date, start_tran_date_time, po_number, item_number,
       sum(tran_qty)::BIGINT AS total_units, sum(damage_cost)::DOUBLE AS total_damage_cost
FROM {priced_findings}
LEFT JOIN fiscal_calendar ON common_date_dttm = start_tran_date_time::DATE
WHERE start_tran_date_time >= TIMESTAMP '2024-03-19 14:00:00'
GROUP BY ALL
HAVING sum(damage_cost) > 1000
