"""Declared schemas of the billing tables.

Each job reads only the columns it needs, but a used column that is missing or has another type fails the read
instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

USAGE_METADATA = T.StructType(
    [
        T.StructField("cluster_id", T.StringType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("job_run_id", T.LongType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("endpoint_name", T.StringType()),
        T.StructField("notebook_path", T.StringType()),
    ]
)

IDENTITY_METADATA = T.StructType([T.StructField("run_as", T.StringType())])

USAGE_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("workspace_id", T.LongType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("cloud", T.StringType()),
        T.StructField("usage_start_time", T.TimestampType()),
        T.StructField("usage_end_time", T.TimestampType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("custom_tags", T.ArrayType(T.StringType())),
        T.StructField("usage_unit", T.StringType()),
        T.StructField("usage_quantity", T.DecimalType(18, 6)),
        T.StructField("usage_metadata", USAGE_METADATA),
        T.StructField("identity_metadata", IDENTITY_METADATA),
        T.StructField("record_type", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("billing_origin_product", T.StringType()),
    ]
)

PRICE_STRUCT = T.StructType(
    [
        T.StructField("default", T.DecimalType(12, 6)),
        T.StructField("promotional", T.StructType([T.StructField("default", T.DecimalType(12, 6))])),
        T.StructField("effective_list", T.StructType([T.StructField("default", T.DecimalType(12, 6))])),
    ]
)

LIST_PRICES = T.StructType(
    [
        T.StructField("sku_name", T.StringType()),
        T.StructField("cloud", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("usage_unit", T.StringType()),
        T.StructField("price_start_time", T.TimestampType()),
        T.StructField("price_end_time", T.TimestampType()),
        T.StructField("pricing", PRICE_STRUCT),
    ]
)

CONTRACTS = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("contract_start", T.DateType()),
        T.StructField("contract_years", T.IntegerType()),
        T.StructField("contract_amount_usd", T.DoubleType()),
        T.StructField("expected_annual_dbu_usd", T.DoubleType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("signed_time", T.TimestampType()),
        T.StructField("terms_note", T.StringType()),
    ]
)

DISCOUNT_RATES = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("discount_pct", T.DecimalType(5, 4)),
    ]
)

SKU_DISCOUNT_RATES = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("discount_pct", T.DecimalType(5, 4)),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "usage_records": USAGE_RECORDS,
    "list_prices": LIST_PRICES,
    "contracts": CONTRACTS,
    "discount_rates": DISCOUNT_RATES,
    "sku_discount_rates": SKU_DISCOUNT_RATES,
}

# Columns each table must carry for pricing; the other declared columns are read when a report asks for them.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "usage_records": (
        "record_id",
        "account_id",
        "sku_name",
        "usage_date",
        "usage_unit",
        "usage_quantity",
        "billing_origin_product",
    ),
    "list_prices": ("sku_name", "price_start_time", "price_end_time", "pricing"),
    "contracts": ("contract_id", "account_id", "contract_start", "contract_years", "contract_amount_usd"),
    "discount_rates": ("contract_id", "product_group", "discount_pct"),
    "sku_discount_rates": ("contract_id", "sku_name", "discount_pct"),
}
