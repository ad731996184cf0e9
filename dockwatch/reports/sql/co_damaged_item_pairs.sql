WITH damaged AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item_number) AS pos
    FROM (SELECT DISTINCT po_number, item_number FROM {priced_findings})
)
SELECT a.item_number AS item_a, b.item_number AS item_b, count(*) AS shared_pos,
       a.pos AS pos_a, b.pos AS pos_b,
       count(*) * (SELECT count(DISTINCT po_number) FROM damaged) / (a.pos * b.pos) AS lift
FROM damaged a
JOIN damaged b ON a.po_number = b.po_number AND a.item_number < b.item_number
GROUP BY item_a, item_b, pos_a, pos_b
HAVING count(*) >= 3
