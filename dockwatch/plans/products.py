"""Pack sizes and the product dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from dockwatch.checkpoints import checkpoint
from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.operators.counts import count_distinct
from dockwatch.operators.joins import lookup_join, salted_join
from dockwatch.plans.qualifying import filter_by_monitored_sites
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import PACKAGING_ATTRIBUTE

PACK_QUANTITIES = {
    "eaches_per_case": "quantity_per_cs",
    "eaches_per_layer": "quantity_per_la",
    "eaches_per_pallet": "quantity_per_pa",
}

PRODUCT_COLUMNS = (
    "wh_id",
    "product_key",
    "item_number",
    "length",
    "width",
    "height",
    "product_manufacturer_name",
    "parent_company",
    "product_category_level3",
    "product_merch_classification3",
    "packaging",
    "product_name",
    "uom_weight",
    "product_unit_cost",
    *PACK_QUANTITIES,
)


def filter_enabled_item_vendors(
    item_location_vendor: DataFrame, settings: Settings
) -> DataFrame:
    """Return today's item-location-vendor rows, excluding those disabled or of unknown status."""
    return item_location_vendor.filter(
        (col("snapshot_date") == settings.today)
        & (col("product_vendor_location_disabled_flag") == "false")
    )


def normalize_product_master(product_master: DataFrame) -> DataFrame:
    """Rename product master columns to the library's standard names."""
    return product_master.withColumnsRenamed(
        {"product_part_number": "item_number", "attribute_packagingtype": "packaging"}
    )


def get_item_pack_sizes(sources: Sources, settings: Settings) -> DataFrame:
    """Return the distinct pack sizes for each `item_number` in the product master."""
    master_items = (
        normalize_product_master(sources["product_master"])
        .select("item_number")
        .distinct()
    )
    packs = _get_supplied_pack_sizes(sources, settings).distinct()
    return lookup_join(packs, master_items, ["item_number"], "left_semi")


def get_min_pack_sizes(sources: Sources, settings: Settings) -> DataFrame:
    """Return one row per `item_number` with the minimum positive size of each pack type."""
    min_sizes = [
        F.min(when(col(size) > 0, col(size))).alias(size) for size in PACK_QUANTITIES
    ]
    return get_item_pack_sizes(sources, settings).groupBy("item_number").agg(*min_sizes)


def find_duplicate_products(
    sources: Sources, settings: Settings, whole_tables: bool = False
) -> DataFrame:
    """Return site-item pairs with multiple product dimension rows, counted in `product_rows`.

    The dimension is the Cartesian product of an item's measurements, master records and pack
    sizes, so multiplying the three counts gives its row count without materializing it. The inputs
    are unioned and counted together to avoid a join. The result is partitioned by item.

    `whole_tables` returns the same rows with two fewer shuffles, at the cost of an eager scan of
    the item numbers. Use it for sources that have not been pruned to a few items.
    """
    packs = _get_supplied_pack_sizes(sources, settings)
    dfs_by_kind = {
        "measurements": _get_site_measurements(sources, settings),
        "records": _get_master_with_packaging(sources),
        "packs": checkpoint(packs) if whole_tables else packs,
    }
    tagged_dfs = [df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()]
    variants = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    variants = variants.filter(col("item_number").isNotNull())
    if whole_tables:
        counts = count_distinct(variants, ["item_number", "wh_id", "kind"]).withColumns(
            {kind: when(col("kind") == kind, col("count")) for kind in dfs_by_kind}
        )
    else:
        by_site = variants.distinct().groupBy("item_number", "wh_id")
        counts = by_site.agg(
            *[count_if(col("kind") == kind).alias(kind) for kind in dfs_by_kind]
        )
    item_window = Window.partitionBy(
        "item_number"
    )  # One row per site, plus up to two item-level rows.
    record_count = F.sum("records").over(item_window)
    pack_count = F.sum("packs").over(item_window)
    combination_count = (
        col("measurements") * record_count * greatest(pack_count, lit(1))
    )
    products = counts.select(
        "wh_id", "item_number", combination_count.alias("product_rows")
    )
    return products.filter(col("product_rows") > 1)


def pack_sizes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return units per case, layer and pallet from today's enabled vendor rows at fulfilment sites.

    Each item has one row per distinct set of sizes. There is no fallback to older snapshots.
    """
    return get_item_pack_sizes(Sources(spark, source), settings).withColumnRenamed(
        "item_number", "item"
    )


def product_dim(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the product dimension by site and item.

    Includes size, weight, manufacturer, category, packaging, list cost and pack sizes. Pack sizes
    are joined by item, regardless of which site reported them. Inputs are deduplicated before the
    joins, so the result is distinct without shuffling the wide rows. Salting spreads skewed items
    across tasks.
    """
    sources = Sources(spark, source)
    join_keys = ["item_number"]
    master_records = checkpoint(_get_master_with_packaging(sources).distinct())
    packs = checkpoint(_get_supplied_pack_sizes(sources, settings).distinct())
    measurements = checkpoint(_get_site_measurements(sources, settings).distinct())
    # Items without packs get one row of null sizes; the anti join shuffles only item numbers.
    master_items, items_with_packs = (
        df.select(join_keys).distinct() for df in (master_records, packs)
    )
    items_without_packs = checkpoint(
        lookup_join(master_items, items_with_packs, join_keys, "left_anti")
    )
    items = salted_join(
        master_records,
        packs.unionByName(items_without_packs, allowMissingColumns=True),
        join_keys,
    )
    products = salted_join(measurements, checkpoint(items), join_keys)
    return cast_decimals_to_double(products.select(*PRODUCT_COLUMNS))


def _get_supplied_pack_sizes(sources: Sources, settings: Settings) -> DataFrame:
    join_keys = ["item_number", "wh_id", "supplier"]
    enabled_item_vendors = (
        filter_enabled_item_vendors(sources["item_location_vendor"], settings)
        .filter(col("vendor_product_part_number").isNotNull())
        .select("product_part_number", "location_code", "vendor_number")
        .toDF(*join_keys)
        .distinct()
    )
    snapshot = (
        sources["item_location_snapshot"]
        .filter(col("snapshot_dt") == settings.today)
        .withColumnsRenamed({"item": "item_number", "location": "wh_id"})
    )
    site_items = filter_by_monitored_sites(snapshot, sources["warehouses"], settings)
    sizes = [
        F.round(source).cast("long").alias(size)
        for size, source in PACK_QUANTITIES.items()
    ]
    return lookup_join(site_items, enabled_item_vendors, join_keys, "left_semi").select(
        "item_number", *sizes
    )


def _get_master_with_packaging(sources: Sources) -> DataFrame:
    """Return product master records, taking packaging from `product_attributes` if it exists."""
    master_records = normalize_product_master(sources["product_master"])
    if "product_attributes" not in sources:
        return master_records
    packaging = sources["product_attributes"].select(
        col("partnumber").cast("string").alias("item_number"),
        col(f"`{PACKAGING_ATTRIBUTE}`").alias("packaging"),
    )
    master_records = master_records.drop("packaging").distinct()
    return lookup_join(master_records, packaging.distinct(), ["item_number"], "inner")


def _get_site_measurements(sources: Sources, settings: Settings) -> DataFrame:
    measurements = filter_by_monitored_sites(
        sources["item_uom"], sources["warehouses"], settings
    )
    return measurements.drop("uom")
