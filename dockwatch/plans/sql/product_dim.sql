SELECT DISTINCT measured.* EXCLUDE (uom),
       master.* EXCLUDE (product_part_number, product_unit_cost, attribute_packagingtype),
       master.product_unit_cost::DOUBLE AS product_unit_cost,
       master.attribute_packagingtype AS packaging,
       packs.* EXCLUDE (item)
FROM item_uom measured
SEMI JOIN warehouses site ON site.wh_id = measured.wh_id AND site.type = 'FC'
JOIN product_master master ON master.product_part_number = measured.item_number
LEFT JOIN {pack_sizes} packs ON packs.item = measured.item_number
