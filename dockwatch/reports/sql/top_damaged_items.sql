SELECT wh_id, item_number, sum(finding.damage_cost)::DOUBLE AS damage_cost,
       sum(tran_qty)::BIGINT AS damaged_units,
       count(DISTINCT (po_number, start_tran_date_time)) AS incidents,
       (row_number() OVER (
           PARTITION BY wh_id ORDER BY sum(finding.damage_cost) DESC, item_number
       ))::INT AS item_rank
FROM {priced_findings} finding
WHERE finding.damage_cost IS NOT NULL
GROUP BY wh_id, item_number
QUALIFY item_rank <= 10
