SELECT wh_id, po_number, item_number, start_tran_date_time, row_html FROM {rendered_alerts}
