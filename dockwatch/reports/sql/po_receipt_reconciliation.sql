WITH ordered AS (
    SELECT document_number AS po_number, product_part_number AS item_number,
           coalesce(sum(ordered_qty), 0) AS wanted
    FROM po_lines
    GROUP BY ALL
),
delivered AS (
    SELECT control_number AS po_number, item_number,
           coalesce(sum(tran_qty) FILTER (tran_type = '151'), 0) AS good,
           coalesce(sum(tran_qty) FILTER (tran_type = '183'), 0) AS damaged
    FROM tran_log
    WHERE tran_type IN ('151', '183')
    GROUP BY ALL
)
SELECT po_number, item_number, coalesce(wanted, 0)::BIGINT AS ordered_units,
       coalesce(good, 0)::BIGINT AS received_units, coalesce(damaged, 0)::BIGINT AS damaged_units,
       CASE WHEN wanted IS NULL THEN 'not_ordered'
            WHEN good IS NULL THEN 'not_received'
            WHEN good + damaged < wanted THEN 'short'
            WHEN good + damaged = wanted THEN 'complete'
            ELSE 'over' END AS status
FROM ordered
FULL JOIN delivered USING (po_number, item_number)
WHERE po_number IS NOT NULL AND item_number IS NOT NULL
