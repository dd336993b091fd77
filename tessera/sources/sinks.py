"""Writers: named tables and delimited text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import to_text


def save_table(df: DataFrame, name: str, mode: str = "error") -> None:
    """Store ``df`` as the catalog table ``name``; by default fail if the name is taken."""
    df.write.mode(mode).format("parquet").saveAsTable(name)


def delimited_lines(df: DataFrame, sep: str) -> DataFrame:
    """One ``value`` text column: the row's fields joined by ``sep``, NULL as ``None``.

    No quoting or escaping, matching plain ``str()`` joins of the values.
    """
    return df.select(F.concat_ws(sep, *[to_text(c) for c in df.columns]).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", order_by: list[Column] | None = None) -> None:
    """Overwrite ``path`` with text lines of ``df``.

    With ``order_by``, rows are range-partitioned and sorted, so reading the part
    files in name order yields the lines in that order; no single task sorts it all.
    """
    lines_src = df.orderBy(*order_by) if order_by else df
    value = F.concat_ws(sep, *[to_text(c) for c in df.columns]).alias("value")
    lines_src.select(value).write.mode("overwrite").text(path)
