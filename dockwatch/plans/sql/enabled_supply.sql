SELECT * FROM item_location_vendor
WHERE snapshot_date = DATE '2024-03-20' AND product_vendor_location_disabled_flag = 'false'
