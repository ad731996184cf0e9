WITH RECURSIVE supply AS (
    SELECT DISTINCT vendor_number AS vendor, product_part_number AS item
    FROM {enabled_supply}
    WHERE vendor_number IS NOT NULL AND product_part_number IS NOT NULL
),
links AS (SELECT DISTINCT a.vendor, b.vendor AS other FROM supply a JOIN supply b USING (item)),
reachable (vendor_number, vendor) AS (
    SELECT vendor, vendor FROM supply
    UNION
    SELECT vendor_number, other FROM reachable JOIN links USING (vendor)
)
SELECT vendor_number, min(vendor) AS group_id, count(DISTINCT vendor) AS group_vendors,
       count(DISTINCT item) AS group_items
FROM reachable
JOIN supply USING (vendor)
GROUP BY ALL
