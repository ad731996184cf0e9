WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY wh_id ORDER BY start_tran_date_time DESC, po_number, item_number, row_html
    ) AS place
    FROM {rendered_alerts}
),
pages AS (
    SELECT wh_id, ((place - 1) // 20 + 1)::INT AS page, count(*) AS row_count,
           sum(cents)::BIGINT AS total, string_agg(row_html, '' ORDER BY place) AS rows_html
    FROM placed
    GROUP BY ALL
)
SELECT * EXCLUDE (total), format('${:,}.{:02d}', total // 100, total % 100) AS total_cost_text,
       '<tr><th>WH_ID</th><th>PO_NUMBER</th><th>ITEM_NUMBER</th>'
       || '<th>FINANCIAL_CALENDAR_REPORTING_YEAR</th><th>FINANCIAL_CALENDAR_REPORTING_PERIOD</th>'
       || '<th>START_TRAN_DATE</th><th>START_TRAN_DATE_TIME</th><th>TOTAL_UNITS</th>'
       || '<th>TOTAL_DAMAGE_COST</th><th>INSERTED_TS</th></tr>' AS header_html,
       '<html><head><meta charset="utf-8"></head><body>'
       || '<h3>Inbound Damages Over $1000 Detected</h3>'
       || '<p>Total Rows Inserted: ' || row_count || '<br>Total Damage Cost: ' || total_cost_text
       || '</p><table border="1"><thead>' || header_html || '</thead><tbody>' || rows_html
       || '</tbody></table></body></html>' AS html_body
FROM pages
