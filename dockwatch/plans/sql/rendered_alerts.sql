SELECT *, replace(printf('%.2f', total_damage_cost), '.', '')::BIGINT AS cents,
       '<tr>' || array_to_string([
           '<td>'
           || coalesce(cell.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'), 'None')
           || '</td>'
           FOR cell IN [
               wh_id, po_number, item_number,
               financial_calendar_reporting_year, financial_calendar_reporting_period,
               start_tran_date::VARCHAR, strftime(start_tran_date_time, '%Y-%m-%d %H:%M:%S'),
               total_units::VARCHAR, regexp_replace(printf('%.2f', total_damage_cost), '0$', ''),
               strftime(inserted_ts, '%Y-%m-%d %H:%M:%S')
           ]
       ], '') || '</tr>' AS row_html
FROM {pending_alerts}
