SELECT DISTINCT item,
       round(quantity_per_cs)::BIGINT AS eaches_per_case,
       round(quantity_per_la)::BIGINT AS eaches_per_layer,
       round(quantity_per_pa)::BIGINT AS eaches_per_pallet
FROM item_location_snapshot stock
SEMI JOIN product_master master ON master.product_part_number = stock.item
SEMI JOIN warehouses site ON site.wh_id = stock.location AND site.type = 'FC'
SEMI JOIN {enabled_supply} supply
    ON supply.product_part_number = stock.item
   AND supply.location_code = stock.location
   AND supply.vendor_number = stock.supplier
   AND supply.vendor_product_part_number IS NOT NULL
WHERE stock.snapshot_dt = DATE '2024-03-20'
