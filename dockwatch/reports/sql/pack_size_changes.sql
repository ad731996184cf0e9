WITH entries AS (
    SELECT snapshot_dt, item, location, supplier,
           [max(quantity_per_cs), max(quantity_per_la), max(quantity_per_pa)]::DOUBLE[] AS sizes
    FROM item_location_snapshot
    WHERE item || location || supplier IS NOT NULL AND snapshot_dt IS NOT NULL
    GROUP BY ALL
),
day_before AS (SELECT * REPLACE (snapshot_dt + 1 AS snapshot_dt) FROM entries)
SELECT snapshot_dt, item, location, supplier,
       CASE WHEN was.sizes IS NULL THEN 'added'
            WHEN now.sizes IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.sizes[1] AS old_per_cs, was.sizes[2] AS old_per_la, was.sizes[3] AS old_per_pa,
       now.sizes[1] AS new_per_cs, now.sizes[2] AS new_per_la, now.sizes[3] AS new_per_pa
FROM day_before was
FULL JOIN entries now USING (snapshot_dt, item, location, supplier)
WHERE was.sizes IS DISTINCT FROM now.sizes
  AND snapshot_dt IN (SELECT snapshot_dt FROM entries INTERSECT SELECT snapshot_dt FROM day_before)
