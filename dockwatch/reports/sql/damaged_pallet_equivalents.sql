WITH packs AS MATERIALIZED {pack_sizes}
SELECT *,
       damaged_units / (
           SELECT min(eaches_per_case) FROM packs WHERE item = item_number AND eaches_per_case > 0
       ) AS case_equivalents,
       damaged_units / (
           SELECT min(eaches_per_pallet) FROM packs
           WHERE item = item_number AND eaches_per_pallet > 0
       ) AS pallet_equivalents,
       damaged_units * (
           SELECT max(uom_weight) FROM item_uom unit
           WHERE unit.wh_id = damage.wh_id AND unit.item_number = damage.item_number
             AND uom = 'EA' AND isfinite(uom_weight) AND uom_weight > 0
       ) AS damaged_weight
FROM (
    SELECT wh_id, item_number, sum(tran_qty)::BIGINT AS damaged_units
    FROM {priced_findings}
    GROUP BY ALL
) damage
