SELECT vendor_key,
       count(*) FILTER (covered) AS covered_rows,
       count(*) FILTER (NOT covered) AS uncovered_rows,
       coalesce(sum(damage_cost) FILTER (covered), 0)::DOUBLE AS covered_cost,
       coalesce(sum(damage_cost) FILTER (NOT covered), 0)::DOUBLE AS uncovered_cost
FROM (
    SELECT vendor_key, damage_cost, EXISTS (
        FROM deals
        WHERE supplier_site_number = vendor_key::VARCHAR AND dh_deal_status = 'ACCEPTED'
          AND start_tran_date_time::DATE BETWEEN dh_deal_start_date AND dh_deal_end_date - 1
    ) AS covered
    FROM {priced_findings}
    WHERE vendor_key IS NOT NULL
)
GROUP BY ALL
