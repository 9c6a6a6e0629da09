"""CSV exports loaded into typed columns, with the rows that don't fit set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.sources.export import export_table

USER_SCHEMA = "uid bigint, reg_date timestamp_ntz, device string, gender string, country string, age int"

#: Text comes back as it was written: quotes are doubled, blanks kept, line breaks allowed inside
#: quotes. An empty field is null, and "" is empty text.
CSV_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: Stands for an empty field while a file is parsed, so that it differs from empty text.
NO_VALUE = "\0"
#: Holds the whole text of a row with too few or too many fields.
BROKEN_ROW = "broken_row"


def load_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of a CSV file or folder whose files begin with a header line.

    ``rows`` has the columns and types of ``schema``. A row with text that doesn't fit its column's
    type, or with the wrong number of fields, goes to ``quarantine``: all columns as text, unchanged, and
    ``broken_row``. A header with other names than the schema's is an error. As line breaks may
    occur in fields, one task reads each file: export large tables as many files.
    """
    typed = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in typed] +
                           [T.StructField(BROKEN_ROW, T.StringType())])
    raw = spark.read.options(**CSV_FORMAT, enforceSchema="false", nullValue=NO_VALUE, mode="PERMISSIVE",
                             columnNameOfCorruptRecord=BROKEN_ROW).schema(as_text).csv(path)
    fits = F.col(BROKEN_ROW).isNull()
    for f in typed:
        fits = fits & (F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull())
    rows = raw.where(fits).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in typed])
    return rows, raw.where(~fits)


def load_users(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The app's user export as a typed table: ``users`` and ``quarantine`` are written under ``out_dir``."""
    users, quarantine = load_csv(spark, path, USER_SCHEMA)
    export_table(users, f"{out_dir}/users")
    export_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/users")
