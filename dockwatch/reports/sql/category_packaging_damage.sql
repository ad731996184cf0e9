SELECT ['both', 'category', 'packaging', 'all'][grouping(category, packaging) + 1] AS total_level,
       category, packaging, count(*) AS line_count,
       count(*) FILTER (damage_rows > 0) AS damaged_lines,
       damaged_lines / line_count AS damage_rate, sum(damage_cost)::DOUBLE AS damage_cost
FROM {priced_delivery_lines}
LEFT JOIN (
    SELECT product_part_number, min(product_category_level3) AS category,
           min(attribute_packagingtype) AS packaging
    FROM product_master
    GROUP BY ALL
) ON product_part_number = item_number
GROUP BY CUBE (category, packaging)
HAVING count(*) > 0
