"""Restartable replay of a dimension's full history, committed in chunks of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.history import daily_latest, replay_loads, replay_versions
from salesmart.operators.scd2 import DimensionSpec, dimension_mark, merge_versions, scd2_initial
from salesmart.sources.store import SegmentTable


def sales_days(staged: DataFrame, after: dt.date | None) -> list[dt.date]:
    """Distinct line dates after `after`, ascending. At most one value per calendar day."""
    days = staged.select("tgl_referensi").filter(F.col("tgl_referensi").isNotNull()).distinct()
    if after is not None:
        days = days.filter(F.col("tgl_referensi") > F.lit(after))
    return sorted(r[0] for r in days.collect())


def backfill_history(
    staged: DataFrame, spec: DimensionSpec, store: SegmentTable, days_per_load: int = 92, null_safe: bool = False
) -> DataFrame:
    """Replay the type 2 load once per sales day, committing every `days_per_load` days.

    A restart resumes after the dimension's mark: days up to the latest committed
    version start are done, and replaying later days again changes nothing, because
    each day is compared with the active version it would be compared with anyway.
    """
    mark = dimension_mark(store.read()) if store.exists() else None
    days = sales_days(staged, mark)
    for i in range(0, len(days), days_per_load):
        chunk = days[i : i + days_per_load]
        lines = staged.filter(F.col("tgl_referensi").between(F.lit(chunk[0]), F.lit(chunk[-1])))
        daily = daily_latest(lines, spec)
        if store.exists():
            existing = store.read()
            changes = replay_versions(daily, spec, seed=existing, null_safe=null_safe)
            store.replace(merge_versions(existing, changes))
        else:
            store.replace(replay_versions(daily, spec, null_safe=null_safe))
    return store.read()


def backfill_loads(staged: DataFrame, dimensions: dict[str, DimensionSpec], root: str) -> dict[str, SegmentTable]:
    """Store every dimension with the versions that the load runs of the staged lines gave it.

    Each dimension's table lies under `root`, beside a record of the last run it contains.
    A restart, or a call after further runs, goes on after that run; a dimension that is up
    to date is left alone. If the job stops between a table and its record, the runs are
    replayed on the finished table, which changes nothing.
    """
    spark = staged.sparkSession
    last = staged.agg(F.max(F.unix_micros("load_at"))).first()[0]
    stores = {}
    for name, spec in dimensions.items():
        schema = scd2_initial(spark.createDataFrame([], staged.schema), spec).schema
        stores[name] = store = SegmentTable(spark, f"{root}/{name}", T.StructType([T.StructField(f.name, f.dataType) for f in schema]))
        record = SegmentTable(spark, f"{root}/{name}_runs", T.StructType([T.StructField("load", T.LongType())]))
        done = record.read().first()["load"] if record.exists() else None
        if store.exists() and done == last:
            continue
        if store.exists():
            existing = store.read()
            changes = replay_loads(staged, spec, existing, done).checkpoint()
            if not changes.isEmpty():
                store.replace(merge_versions(existing, changes))
        else:
            store.replace(replay_loads(staged, spec))
        record.replace(spark.createDataFrame([(last,)], record.schema).coalesce(1))
    return stores
