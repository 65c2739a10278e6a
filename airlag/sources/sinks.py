"""Writers for staged tables and reports.

Every writer replaces an earlier output by default, so a rerun or a retried step gives the
same files instead of failing on what the first attempt wrote. Spark's commit protocol moves
task output into place only when the whole job succeeds, so a stopped run leaves no doubled
rows behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from airlag.schema import DEFAULT_STAGING_PARTITIONS

# Keep text exactly as it is: Spark's CSV writer trims outer spaces unless told not to.
_TEXT_AS_IS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def _spread(df: DataFrame, partitions: int | None) -> DataFrame:
    return df if partitions is None else df.repartition(partitions)


def sink_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
    replace_partitions_only: bool = False,
) -> None:
    """Write Parquet. With `replace_partitions_only`, an overwrite replaces only the partitions
    present in `df`, leaving the others readable and unchanged."""
    writer = _spread(df, partitions).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def sink_staged_csv(df: DataFrame, path: str, mode: str = "overwrite",
                    partitions: int | None = DEFAULT_STAGING_PARTITIONS) -> None:
    """Write staged flights as headerless comma-separated text, an empty field for NULL."""
    _spread(df, partitions).write.mode(mode).options(**_TEXT_AS_IS).option("header", "false").csv(path)


def sink_text(lines: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write finished lines: one text column beside those that name the folder."""
    lines.write.mode(mode).partitionBy(*partition_by).text(path)


def sink_report_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a report as CSV with a header line."""
    df.write.mode(mode).options(**_TEXT_AS_IS).option("header", "true").csv(path)


def sink_single_file(df: DataFrame, path: str, order: Sequence[Column] = (), mode: str = "overwrite",
                     header: bool = False) -> None:
    """Write a small report as exactly one headerless text file, rows in `order`.

    Meant for reports of a few rows: the rows are moved to one task, sorted there, and written.
    """
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.mode(mode).options(**_TEXT_AS_IS).option("header", str(header).lower()).csv(path)
