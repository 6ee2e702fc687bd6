"""Reading and writing warehouse layers in a relational database over JDBC.

The source system keeps every layer in a database; these functions move a layer
between such a database and Spark. Reads are split into parallel range queries on a
numeric or date column, so a large table is not pulled through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table; with `partition_column`, as `num_partitions` parallel range queries.

    The column's bounds are fetched first with one small aggregate query, so the ranges
    cover the whole table whatever its values.
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.format("jdbc").options(**options).load()
    bounds = (
        spark.read.format("jdbc")
        .options(**{**options, "dbtable": f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"})
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return spark.read.format("jdbc").options(**options).load()
    return (
        spark.read.format("jdbc")
        .options(**options)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int = 8,
) -> None:
    """Write a DataFrame to a table, with at most `max_connections` concurrent writers.

    Column names are kept as they are; the database must accept them.
    """
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    (
        out.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {}))
        .mode(mode)
        .save()
    )


def jdbc_io(
    spark: SparkSession, url: str, table: str, df: DataFrame | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read a layer from a database table, or, given `df`, write it there and read it back."""
    if df is not None:
        write_jdbc(df, url, table, mode="overwrite", properties=properties)
    return read_jdbc(spark, url, table, properties=properties)
