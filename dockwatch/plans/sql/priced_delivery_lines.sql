WITH receipts AS (
    SELECT wh_id, po_number, item_number, vendor_key,
           min(start_tran_date_time) AS first_received_ts, sum(tran_qty)::BIGINT AS received_units
    FROM {usable_transactions}
    WHERE tran_type = '151'
    GROUP BY ALL
)
SELECT receipts.*, count(finding.tran_log_id) AS damage_rows,
       coalesce(sum(finding.tran_qty), 0)::BIGINT AS damaged_units,
       coalesce(sum(finding.damage_cost), 0) AS damage_cost
FROM receipts
LEFT JOIN {priced_findings} finding USING (wh_id, po_number, item_number)
GROUP BY ALL
