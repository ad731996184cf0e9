SELECT CASE grouping(financial_calendar_reporting_year, financial_calendar_reporting_period, wh_id)
           WHEN 0 THEN 'site' WHEN 1 THEN 'period' WHEN 3 THEN 'year' ELSE 'all'
       END AS total_level,
       financial_calendar_reporting_year, financial_calendar_reporting_period, wh_id,
       count(*) AS damage_rows, count(DISTINCT po_number) AS po_count,
       sum(tran_qty)::BIGINT AS damaged_units, coalesce(sum(damage_cost), 0)::DOUBLE AS damage_cost
FROM {priced_findings}
LEFT JOIN fiscal_calendar ON common_date_dttm = start_tran_date_time::DATE
GROUP BY ROLLUP (financial_calendar_reporting_year, financial_calendar_reporting_period, wh_id)
HAVING count(*) > 0
