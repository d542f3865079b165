"""Raw CSV booking exports: split, validate and type each line, in parallel.

Each landing row holds one delivered file (``file_path``, ``received_at``,
``body``).  Bodies are split into numbered lines with ``posexplode``; every
line is then parsed on its own with built-in expressions, so the work spreads
over all tasks that hold deliveries and no file passes through the driver.

Validity of a data line: exactly eight comma-separated fields (a
double-quoted field may hold commas); integer ``account_id``,
``contract_id``, ``product_id`` and ``quantity``; real ``M/d/yyyy`` dates;
an amount that is empty (NULL) or a decimal, optionally with thousands
commas and optionally quoted.  Blank lines are skipped and never invalid;
line numbers count the header (line 1) and blank lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlane.sources.schemas import LEDGER_COLUMNS

BOM = "\ufeff"
# Split on commas that are outside double quotes (an even number of quotes follows).
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
GROUPED_DECIMAL = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "M/d/yyyy"
FIELD_NAMES = LEDGER_COLUMNS


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: ``file_path, received_at, line_no, line`` (trailing CR removed, BOM kept off)."""
    lines = files.select(
        "file_path",
        "received_at",
        F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "raw"),
    )
    text = F.regexp_replace(F.col("raw"), "\r$", "")
    text = F.when(F.col("pos") == 0, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    return lines.select(
        "file_path", "received_at", (F.col("pos") + 1).cast("int").alias("line_no"), text.alias("line")
    )


RAW_SCHEMA = ", ".join(f"c{i} STRING" for i in range(8))
CSV_LINE = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, not counting commas inside double quotes."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, splitting only on commas outside double quotes."""
    return F.split(line, FIELD_SPLIT, -1)


def unquote(field: Column) -> Column:
    """Remove one pair of surrounding double quotes and undouble inner quotes."""
    quoted = field.rlike('^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, '^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def header_name(field: Column) -> Column:
    """Header field as a column name: BOM, surrounding spaces and quotes removed, upper-cased."""
    f = F.trim(F.regexp_replace(field, BOM, ""))
    f = F.regexp_replace(f, '^"(.*)"$', "$1")
    return F.upper(F.trim(f))


def _int(field: Column, dtype: str) -> Column:
    return F.when(field.rlike(INTEGER), field.try_cast(dtype))


def _date(field: Column) -> Column:
    return F.when(field.rlike(US_DATE), F.try_to_date(field, DATE_FORMAT))


def _amount(field: Column) -> tuple[Column, Column]:
    """(is_valid, value) of an amount field."""
    raw = field
    plain = raw.rlike(PLAIN_DECIMAL) | raw.rlike(GROUPED_DECIMAL)
    value = F.regexp_replace(raw, ",", "").try_cast("decimal(18,2)")
    empty = field == F.lit("")
    return (empty | (plain & value.isNotNull())), F.when(~empty, value)


def parsed_lines(files: DataFrame) -> DataFrame:
    """Data lines with their typed values and a validity flag.

    Columns: ``file_path, received_at, line_no, line``, the eight ledger
    columns (NULL unless the line has eight fields), ``reason`` (the first
    failed check, NULL for a valid line) and ``valid``.  The line is split
    and unquoted once, in its own projection, before the fields are typed.
    """
    keep = ["file_path", "received_at", "line_no", "line"]
    lines = file_lines(files).where((F.col("line_no") > 1) & (F.col("line") != ""))
    # The parsed fields come out of a generator (a one-element array), so a
    # later filter on validity reads them instead of re-parsing the line.
    parsed = F.struct(field_count(F.col("line")).alias("n_fields"), F.from_csv("line", RAW_SCHEMA, CSV_LINE).alias("v"))
    split = lines.select(*keep, F.inline(F.array(parsed)))
    v = [F.coalesce(F.col(f"v.c{i}"), F.lit("")) for i in range(8)]
    typed = split.select(
        *keep,
        "n_fields",
        _int(v[0], "bigint").alias("account_id"),
        _int(v[1], "bigint").alias("contract_id"),
        _date(v[2]).alias("contract_date"),
        v[3].alias("amount_text"),
        _int(v[4], "int").alias("product_id"),
        _int(v[5], "bigint").alias("quantity"),
        _date(v[6]).alias("start_date"),
        _date(v[7]).alias("end_date"),
    )
    amount_ok, amount = _amount(F.col("amount_text"))
    typed = typed.select("*", amount_ok.alias("amount_ok"), amount.alias("contract_amount"))
    checks = [
        (F.col("n_fields") == 8, "field_count"),
        (F.col("account_id").isNotNull(), "account_id"),
        (F.col("contract_id").isNotNull(), "contract_id"),
        (F.col("contract_date").isNotNull(), "contract_date"),
        (F.col("amount_ok"), "contract_amount"),
        (F.col("product_id").isNotNull(), "product_id"),
        (F.col("quantity").isNotNull(), "quantity"),
        (F.col("start_date").isNotNull(), "start_date"),
        (F.col("end_date").isNotNull(), "end_date"),
    ]
    reason = F.lit(None).cast("string")
    for ok, name in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    eight = F.col("n_fields") == 8
    out = typed.select(*keep, *[F.when(eight, F.col(c)).alias(c) for c in FIELD_NAMES], reason.alias("reason"))
    return out.withColumn("valid", F.col("reason").isNull())


def typed_csv_load(files: DataFrame) -> DataFrame:
    """Every valid data line as a typed ledger row, with the delivery and line it came from."""
    p = parsed_lines(files).where("valid")
    return p.select("file_path", "received_at", "line_no", *FIELD_NAMES)


def quarantine(files: DataFrame) -> DataFrame:
    """Every invalid data line with its delivery, line number, raw text and the first failed check."""
    p = parsed_lines(files).where(~F.col("valid"))
    return p.select("file_path", "received_at", "line_no", "line", "reason")


def merge_into_ledger(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert valid file rows into the ledger by contract id.

    The version from the latest ``received_at`` wins, then the greater
    ``file_path``, then the later line; a ledger row loses to any file row, and
    of its copies one stays.  All rows are shuffled once, by contract, after each task has
    dropped those that lose there.
    """
    rows = ledger.select(*FIELD_NAMES).unionByName(
        loaded.select(*FIELD_NAMES, "received_at", "file_path", "line_no"), allowMissingColumns=True
    )
    latest = Window.partitionBy("contract_id").orderBy(
        *(F.col(c).desc_nulls_last() for c in ("received_at", "file_path", "line_no"))
    )
    return rows.withColumn("_n", F.row_number().over(latest)).where("_n = 1").select(*FIELD_NAMES)


def named_lines(lines: DataFrame) -> DataFrame:
    """Per-line facts for uploading each file as an all-string table.

    ``lines`` holds ``file_path, received_at, is_header, line``.  Returns ``file_path,
    received_at, table_name, is_header, fields`` without blank lines, where ``fields`` are the
    unquoted values of the line.
    """
    name = F.upper(F.regexp_extract(F.col("file_path"), r"([^/]+?)(\.[^./]*)?$", 1))
    f = split_fields(F.col("line"))
    return lines.where("is_header OR line <> ''").select(
        "file_path",
        "received_at",
        name.alias("table_name"),
        "is_header",
        F.when(F.col("is_header"), F.transform(f, header_name)).otherwise(F.transform(f, unquote)).alias("fields"),
    )
