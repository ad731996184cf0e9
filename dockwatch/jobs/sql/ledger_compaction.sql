SELECT * REPLACE (bool_or(email_notified) OVER incident AS email_notified),
       count(*) OVER incident AS source_rows
FROM alert_ledger
WINDOW incident AS (PARTITION BY wh_id, po_number, item_number, start_tran_date_time)
QUALIFY 1 = row_number() OVER (
    incident ORDER BY inserted_ts, start_tran_date NULLS LAST, total_damage_cost, total_units,
        financial_calendar_reporting_year NULLS LAST, financial_calendar_reporting_period NULLS LAST
)
