"""Report files: member lists, segment summaries and product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` in ``fmt`` (parquet or csv), replacing what was there.

    Executors write their partitions in parallel; nothing passes through the
    driver. CSV output gets a header row.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    return path
