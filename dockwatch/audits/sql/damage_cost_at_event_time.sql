SELECT wh_id, po_number, item_number, start_tran_date_time, units AS total_units,
       cost::DOUBLE AS latest_cost, price_ts, (units * price)::DOUBLE AS event_time_cost,
       ((cost > 1000) IS TRUE) <> ((units * price > 1000) IS TRUE) AS decision_differs
FROM {priced_incidents}
ASOF LEFT JOIN (
    SELECT product_part_number, document_order_dttm AS price_ts, max(unit_cost) AS price
    FROM po_lines
    GROUP BY ALL
) ON product_part_number = item_number AND start_tran_date_time >= price_ts
