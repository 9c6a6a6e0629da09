"""The legacy export: other column spelling, dates and customer ids stored as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.sources.tables import CANONICAL_COLUMNS

# Legacy column name -> canonical column name.
LEGACY_COLUMN_MAP = {
    "invoiceno": "invoice",
    "stockcode": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoicedate": "invoice_date",
    "unitprice": "price",
    "customerid": "customer_id",
    "country": "country",
}

# Text layout of legacy dates, M/D/YYYY H:MM: month, day and hour without leading
# zeros, minutes with two digits.
LEGACY_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _parse_date(text: F.Column, pattern: str) -> F.Column:
    """Zoneless timestamp from the date text; null when the layout or the calendar
    values are invalid. Built from its parts, so the session time zone plays no part."""
    part = [F.regexp_extract(text, pattern, i) for i in range(1, 6)]
    ok = text.rlike(pattern)
    return F.when(ok, F.try_make_timestamp_ntz(
        part[2].cast("int"), part[0].cast("int"), part[1].cast("int"),
        part[3].cast("int"), part[4].cast("int"), F.lit(0).cast("decimal(16,6)")))


def _parsed(legacy: DataFrame, date_pattern: str) -> DataFrame:
    date_text = F.col("invoicedate")
    parsed_date = _parse_date(date_text, date_pattern)
    cust_text = F.col("customerid")
    parsed_cust = F.when(cust_text.rlike(r"^[0-9]+$"), cust_text.try_cast("bigint"))
    return legacy.select(
        "*",
        parsed_date.alias("_date"),
        parsed_cust.alias("_cust"),
    ).withColumn(
        "_ok",
        F.col("_date").isNotNull() & (cust_text.isNull() | F.col("_cust").isNotNull()),
    )


def conform_legacy(legacy: DataFrame, date_pattern: str = LEGACY_DATE_PATTERN
                   ) -> tuple[DataFrame, DataFrame]:
    """Map legacy rows onto the canonical line schema.

    Returns ``(conformed, quarantine)``. A row whose date text, or non-null
    customer id text, does not parse goes to ``quarantine`` unchanged; every other
    row is returned once, text values untouched. Both outputs come from one
    parsing projection, so the split is a pure per-row filter with no shuffle.
    """
    parsed = _parsed(legacy, date_pattern)
    conformed = parsed.where(F.col("_ok")).select(
        F.col("invoiceno").cast("string").alias("invoice"),
        F.col("stockcode").cast("string").alias("stock_code"),
        F.col("description").cast("string").alias("description"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("_date").alias("invoice_date"),
        F.col("unitprice").cast("double").alias("price"),
        F.col("_cust").alias("customer_id"),
        F.col("country").cast("string").alias("country"),
    )
    quarantine = parsed.where(~F.col("_ok")).select(*legacy.columns)
    assert conformed.columns == CANONICAL_COLUMNS
    return conformed, quarantine
