WITH RECURSIVE firms AS (
    SELECT product_manufacturer_name AS firm,
           min(nullif(parent_company, product_manufacturer_name)) AS parent
    FROM product_master
    WHERE product_manufacturer_name IS NOT NULL
    GROUP BY ALL
),
chains (manufacturer, path) AS (
    SELECT firm, [firm] FROM firms
    UNION ALL
    SELECT manufacturer, list_append(path, parent)
    FROM chains JOIN firms ON firm = path[-1] AND NOT list_contains(path, parent)
),
tops AS (
    SELECT manufacturer, path[-1] AS top_company, (len(path) - 1)::INT AS depth
    FROM chains ANTI JOIN firms ON firm = path[-1] AND parent IS NOT NULL
),
costs AS (
    SELECT maker, sum(damage_cost) AS cost
    FROM {priced_findings}
    JOIN (
        SELECT product_part_number, min(product_manufacturer_name) AS maker
        FROM product_master
        GROUP BY ALL
    ) ON product_part_number = item_number
    GROUP BY ALL
)
SELECT firm AS manufacturer, top_company, depth, coalesce(cost, 0)::DOUBLE AS own_cost,
       if(top_company IS NULL, NULL, sum(coalesce(cost, 0)) OVER (PARTITION BY top_company))::DOUBLE
           AS group_cost
FROM firms
LEFT JOIN tops ON tops.manufacturer = firm
LEFT JOIN costs ON maker = firm
