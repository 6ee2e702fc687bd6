"""Reading the export, the raw layer and the target table with declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import RAW_FIELDS, RAW_SCHEMA, SRC_FIELDS, SRC_SCHEMA, TARGETS_SCHEMA


def source_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema; nothing is inferred from the data."""
    return spark.read.schema(schema).parquet(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The back-office export: 48 columns."""
    return source_scan(spark, path, SRC_SCHEMA)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """A raw-layer table: unique_key, the 48 export columns, load_at."""
    return source_scan(spark, path, RAW_SCHEMA)


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales targets per salesperson, possibly revised."""
    return source_scan(spark, path, TARGETS_SCHEMA)


DECLARED = {"src_sales": SRC_FIELDS, "raw_sales": RAW_FIELDS}


def schema_report(spark: SparkSession, table: str, found: T.StructType, declared: list[tuple[str, str]]) -> DataFrame:
    """Compare a table's stored schema with its declaration, one row per column.

    Columns: table_name, position (1-based), column_name, declared_type, found_type
    (NULL when absent), ok (present at that position with the declared type). A column
    found but not declared is reported with declared_type NULL and ok false.
    """
    found_pos = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(found.fields)}
    rows = []
    declared_names = set()
    for i, (name, dtype) in enumerate(declared, start=1):
        declared_names.add(name)
        pos, ftype = found_pos.get(name, (None, None))
        rows.append((table, i, name, dtype, ftype, pos == i and ftype == dtype))
    for name, (pos, ftype) in found_pos.items():
        if name not in declared_names:
            rows.append((table, pos, name, None, ftype, False))
    schema = "table_name string, position int, column_name string, declared_type string, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema written in a Parquet table's footers (metadata only, no data read)."""
    return spark.read.parquet(path).schema


def check_source_schemas(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Schema report for each named table (src_sales, raw_sales) at its path."""
    reports = [schema_report(spark, name, stored_schema(spark, p), DECLARED[name]) for name, p in paths.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def require_schema(spark: SparkSession, name: str, path: str) -> None:
    """Stop a load when a table's stored schema does not match its declaration."""
    bad = schema_report(spark, name, stored_schema(spark, path), DECLARED[name]).filter(~F.col("ok")).collect()
    if bad:
        cols = ", ".join(r["column_name"] for r in bad)
        raise ValueError(f"{name} at {path} does not match its declared schema: {cols}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/salesmart/{label}-{uuid.uuid4().hex}"
