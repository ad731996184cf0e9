"""Declared schemas of the source tables.

The sources have no key constraints: codes are exact-match strings, any lookup key may have
duplicates and nearly every column is nullable. Only the fiscal calendar has a unique key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(12, 2)
DECIMAL_SUM = DecimalType(38, 2)
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


# One row per warehouse transaction. Rows that share an id are duplicates from redelivery.
TRAN_LOG_SCHEMA = columns(
    tran_log_id=LONG,
    wh_id=TEXT,
    control_number=TEXT,
    item_number=TEXT,
    tran_type=TEXT,
    routing_code=TEXT,
    tran_qty=INT,
    start_tran_date=DATE,
    start_tran_date_time=TIME,
    loaded_ts=TIME,
)

# One row per recorded alert. `email_notified` is null for rows that predate the column.
ALERT_LEDGER_SCHEMA = columns(
    wh_id=TEXT,
    po_number=TEXT,
    item_number=TEXT,
    financial_calendar_reporting_year=TEXT,
    financial_calendar_reporting_period=TEXT,
    start_tran_date=DATE,
    start_tran_date_time=TIME,
    total_units=LONG,
    total_damage_cost=DOUBLE,
    email_notified=BOOLEAN,
    inserted_ts=TIME,
)

SOURCE_SCHEMAS = {
    "tran_log": TRAN_LOG_SCHEMA,
    "warehouses": columns(wh_id=TEXT, type=TEXT),
    "reasons": columns(reason_id=TEXT, description=TEXT, type=TEXT),
    "po_headers": columns(
        document_number=TEXT, vendor_key=LONG, document_ready_to_reconcile_dttm=TIME
    ),
    "po_lines": columns(
        product_part_number=TEXT,
        document_order_dttm=TIME,
        unit_cost=DECIMAL,
        document_number=TEXT,
        ordered_qty=INT,
    ),
    "fiscal_calendar": columns(
        common_date_dttm=DATE,
        financial_calendar_reporting_year=TEXT,
        financial_calendar_reporting_period=TEXT,
    ),
    "item_uom": columns(
        wh_id=TEXT,
        item_number=TEXT,
        uom=TEXT,
        length=DOUBLE,
        width=DOUBLE,
        height=DOUBLE,
        uom_weight=DOUBLE,
    ),
    "item_location_snapshot": columns(
        item=TEXT,
        location=TEXT,
        supplier=TEXT,
        snapshot_dt=DATE,
        quantity_per_cs=DECIMAL,
        quantity_per_la=DECIMAL,
        quantity_per_pa=DECIMAL,
    ),
    "item_location_vendor": columns(
        product_part_number=TEXT,
        location_code=TEXT,
        vendor_number=TEXT,
        vendor_product_part_number=TEXT,
        product_vendor_location_disabled_flag=TEXT,
        snapshot_date=DATE,
    ),
    "product_master": columns(
        product_part_number=TEXT,
        product_key=LONG,
        product_name=TEXT,
        product_manufacturer_name=TEXT,
        parent_company=TEXT,
        product_category_level3=TEXT,
        product_merch_classification3=TEXT,
        product_unit_cost=DECIMAL,
        attribute_packagingtype=TEXT,
    ),
    "deals": columns(
        supplier_site_number=TEXT,
        dh_deal_status=TEXT,
        dh_deal_start_date=DATE,
        dh_deal_end_date=DATE,
    ),
    "alert_ledger": ALERT_LEDGER_SCHEMA,
}

# Optional tables that only some warehouses have. If present, the alert rule uses them in matching.
# The dot in the attribute name is part of the column name, not a nested field reference.
PACKAGING_ATTRIBUTE = "attribute.packagingtype"
OPTIONAL_SCHEMAS = {
    "vendors": columns(vendor_key=LONG),
    "product_attributes": columns(partnumber=LONG, **{PACKAGING_ATTRIBUTE: TEXT}),
}
ALL_SCHEMAS = SOURCE_SCHEMAS | OPTIONAL_SCHEMAS

EVENT_TIME = "start_tran_date_time"
FISCAL_COLUMNS = (
    "financial_calendar_reporting_year",
    "financial_calendar_reporting_period",
)

# A delivery line is one item of one purchase order at one site. An incident is the damage recorded
# on a line at a single event timestamp.
LINE_KEY = ("wh_id", "po_number", "item_number")
INCIDENT_KEY = (*LINE_KEY, EVENT_TIME)
