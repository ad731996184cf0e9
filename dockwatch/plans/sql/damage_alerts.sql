SELECT * FROM {costly_incidents} WHERE start_tran_date_time >= TIMESTAMP '2024-03-19 14:00:00'
