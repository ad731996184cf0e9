SELECT supplier_site_number
FROM deals
WHERE dh_deal_status = 'ACCEPTED'
  AND DATE '2024-03-20' BETWEEN dh_deal_start_date AND dh_deal_end_date - 1
GROUP BY ALL
