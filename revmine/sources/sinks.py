"""Writers for the jobs' result files: CSV, one JSON object, text reports.

Results are written by executors in order: ``orderBy`` range-partitions the
rows and ``coalesce(1)`` is applied only when one file is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None,
              header: str | None = None, single_file: bool = False,
              drop: list[str] | None = None) -> None:
    """Write rows as CSV with a header line.

    ``header`` replaces the column names in the header line (for example
    ``"business_id_1, business_id_2, similarity"``); leading spaces are kept.
    With ``single_file`` one task writes everything, which suits short reports only.
    """
    out = df.orderBy(*order_by) if order_by else df
    if drop:
        out = out.drop(*drop)
    if header is not None:
        names = [h for h in header.split(",")]
        out = out.toDF(*names)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object on one line."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).coalesce(1) \
        .write.mode("overwrite").text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as a single ordered text file."""
    lines.coalesce(1).write.mode("overwrite").text(path)
