SELECT alert.* EXCLUDE (financial_calendar_reporting_year, financial_calendar_reporting_period),
       sum(tran_qty)::BIGINT AS plain_units, sum(damage_cost)::DOUBLE AS plain_cost,
       sum(damage_cost) <= 1000 AS false_alert
FROM {damage_alerts} alert
JOIN {priced_findings} finding USING (wh_id, po_number, item_number, start_tran_date_time)
WHERE alert.start_tran_date IS NOT DISTINCT FROM finding.start_tran_date
GROUP BY ALL
HAVING plain_units <> any_value(total_units) OR plain_cost <> any_value(total_damage_cost)
