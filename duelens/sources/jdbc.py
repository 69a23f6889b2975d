"""Relational database exchange through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append rows to a database table in parallel batches (one connection per partition)."""
    opts = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=opts)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read a database table, split into parallel range reads when a numeric
    partition column and its bounds are given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def export_mart_and_report(mart: DataFrame, report: DataFrame, url: str, properties: dict[str, str] | None = None,
                           mart_table: str = "data_mart", report_table: str = "overdue_by_month_and_amount") -> None:
    """Append the mart and the monthly report to a relational database."""
    append_table(mart, url, mart_table, properties)
    append_table(report, url, report_table, properties)
