"""Declared schemas of the input tables (no inference at read time)."""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DateType()
_M = T.DecimalType(18, 2)

CONTRACTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("contract_id", T.LongType()),
        T.StructField("contract_date", _D),
        T.StructField("contract_amount", _M),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("start_date", _D),
        T.StructField("end_date", _D),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country_id", T.IntegerType()),
        T.StructField("cust_type_id", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("pfamily_id", T.IntegerType()),
        T.StructField("ptype_id", T.IntegerType()),
        T.StructField("intro_date", _D),
    ]
)

PRICE_BOOK = T.StructType(
    [
        T.StructField("prod_id", T.IntegerType()),
        T.StructField("eff_date", _D),
        T.StructField("min_qty", T.IntegerType()),
        T.StructField("max_qty", T.IntegerType()),
        T.StructField("unit_price", _M),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("country_id", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_3alpha", T.StringType()),
        T.StructField("country_iso", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("subregion_id", T.IntegerType()),
    ]
)

QTY_CURVES = T.StructType(
    [
        T.StructField("curve", T.StringType()),
        T.StructField("ptype_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("running_total", T.DoubleType()),
    ]
)

DAY_CURVES = T.StructType(
    [
        T.StructField("curve", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("running_total", T.DoubleType()),
    ]
)

LOGO_CURVE = T.StructType(
    [
        T.StructField("ptype_id", T.IntegerType()),
        T.StructField("months_since_launch", T.IntegerType()),
        T.StructField("new_logos_per_month", T.IntegerType()),
    ]
)

WINBACK_BANDS = T.StructType(
    [
        T.StructField("min_days", T.IntegerType()),
        T.StructField("max_days", T.IntegerType()),
        T.StructField("recap_prob", T.IntegerType()),
    ]
)

ORDER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_kind", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("active_quantity", T.LongType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("change_qty", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("days_to_start", T.IntegerType()),
        T.StructField("end_date", _D),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "contracts": CONTRACTS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "price_book": PRICE_BOOK,
    "countries": COUNTRIES,
    "qty_curves": QTY_CURVES,
    "day_curves": DAY_CURVES,
    "logo_curve": LOGO_CURVE,
    "winback_bands": WINBACK_BANDS,
    "order_requests": ORDER_REQUESTS,
    "landing_files": LANDING_FILES,
}

LEDGER_COLUMNS = [f.name for f in CONTRACTS.fields]
ORDER_COLUMNS = [c for c in LEDGER_COLUMNS if c != "contract_id"]
