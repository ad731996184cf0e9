SELECT vendor_key, count(DISTINCT po_number) AS po_count, count(DISTINCT wh_id) AS site_count,
       count(*) AS line_count, count(*) FILTER (damage_rows > 0) AS damaged_lines,
       sum(received_units)::BIGINT AS received_units, sum(damaged_units)::BIGINT AS damaged_units,
       sum(line.damage_cost)::DOUBLE AS damage_cost, damaged_lines / line_count AS damage_rate,
       rank() OVER (ORDER BY sum(line.damage_cost) DESC) AS cost_rank
FROM {priced_delivery_lines} line
WHERE vendor_key IS NOT NULL
GROUP BY vendor_key
