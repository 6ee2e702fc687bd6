"""Full version history of a type 2 dimension, replayed day by day.

The incremental load keeps one version per run, so history between runs is lost. This
rebuilds it as if the load had run once per sales day: per key and day the day's newest
line is compared with the key's active version, and a change closes that version and
opens a new one.

Plan shape: lines are first reduced to one row per (key, day) with a partial
`WindowGroupLimit`, so a hot key contributes at most one row per day. Each key's days
are then folded in order with the built-in `aggregate` higher-order function, which
runs inside the JVM. A key's array holds at most one entry per day of the replayed
period, a bound set by the calendar, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import utc_date, utc_midnight
from salesmart.functions.keys import version_key
from salesmart.operators.scd2 import DATE, DimensionSpec, candidate_lines, dimension_mark


def daily_latest(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per key and day, the day's newest line (greatest no_urut, NULL highest, then unique_key)."""
    cand = candidate_lines(lines, spec)
    w = Window.partitionBy(*spec.key, DATE).orderBy(
        F.col("no_urut").desc_nulls_first(), F.col("unique_key").desc_nulls_first()
    )
    return cand.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _differs(old: Column, new: Column, null_safe: bool) -> Column:
    return ~old.eqNullSafe(new) if null_safe else F.coalesce(old != new, F.lit(False))


def replay_versions(daily: DataFrame, spec: DimensionSpec, seed: DataFrame | None = None, null_safe: bool = False) -> DataFrame:
    """Versions produced by replaying each key's days in order.

    seed: the dimension's active versions to continue from (for a resumed or chunked
    replay). Returns the changed rows only: new versions, and seed versions that close.
    Unchanged seed versions are not returned.
    """
    key = list(spec.key)
    attrs = [c for c in spec.columns if c not in key]
    elem = F.struct(
        F.col(DATE).alias("d"),
        F.lit(False).alias("seeded"),
        F.lit(None).cast("string").alias("sgt"),
        F.lit(None).cast("timestamp").alias("vstart"),
        *[F.col(a) for a in attrs],
    )
    rows = daily.select(*key, elem.alias("e"))
    if seed is not None:
        touched = daily.select(*[F.col(k).alias(f"_k_{k}") for k in key]).distinct()
        same_key = F.lit(True)
        for k in key:
            same_key = same_key & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        seeded = seed.filter(F.col("is_active")).join(touched, same_key, "left_semi")
        seed_elem = F.struct(
            utc_date(F.col("valid_start")).alias("d"),
            F.lit(True).alias("seeded"),
            F.col("sgt_key").alias("sgt"),
            F.col("valid_start").alias("vstart"),
            *[F.col(a) for a in attrs],
        )
        rows = seeded.select(*key, seed_elem.alias("e")).unionByName(rows)
    days = rows.groupBy(*key).agg(F.array_sort(F.collect_list("e")).alias("days"))

    def step(opened: Column, x: Column) -> Column:
        last = F.element_at(opened, -1)
        changed = F.lit(False)
        for a in spec.tracked:
            changed = changed | _differs(last[a], x[a], null_safe)
        return F.when(changed, F.concat(opened, F.array(x))).otherwise(opened)

    rest = F.slice(F.col("days"), 2, F.size("days") - 1)
    return _changed_versions(days, F.aggregate(rest, F.array(F.col("days")[0]), step), spec)


def _changed_versions(folded: DataFrame, opened: Column, spec: DimensionSpec) -> DataFrame:
    """The versions in each key's array `opened`, without seeds that stay open; each ends where the next begins."""
    key = list(spec.key)
    spans = F.transform(opened, lambda v, i: F.struct(v.alias("v"), F.try_element_at(opened, i + 2)["d"].alias("next_d")))
    flat = folded.select(*key, F.explode(spans).alias("s")).select(*key, "s.v.*", F.col("s.next_d").alias("next_d"))
    changed_rows = flat.filter(~F.col("seeded") | F.col("next_d").isNotNull())
    return changed_rows.select(
        F.when(F.col("seeded"), F.col("sgt")).otherwise(version_key(key, F.col("d"))).alias("sgt_key"),
        *spec.columns,
        F.when(F.col("seeded"), F.col("vstart")).otherwise(utc_midnight(F.col("d"))).alias("valid_start"),
        utc_midnight(F.col("next_d")).alias("valid_end"),
        F.col("next_d").isNull().alias("is_active"),
    )


def _newest_by_load(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each key's newest line after every load run that brought a newer one; `load` is the run's time in microseconds."""
    lines = candidate_lines(lines.withColumn("load", F.unix_micros("load_at")), spec, keep=("load",))
    newness = F.struct(F.col(DATE), F.col("no_urut").isNull(), F.col("no_urut"), F.col("unique_key"))
    in_run = Window.partitionBy(*spec.key, "load").orderBy(F.col(DATE).desc(), F.col("no_urut").desc_nulls_first(), F.col("unique_key").desc())
    newest = lines.withColumn("_rn", F.row_number().over(in_run)).filter("_rn = 1").withColumn("_newness", newness)
    earlier = Window.partitionBy(*spec.key).orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.withColumn("_before", F.max("_newness").over(earlier))
    return newest.filter(F.col("_before").isNull() | (F.col("_newness") > F.col("_before")))


def replay_loads(lines: DataFrame, spec: DimensionSpec, existing: DataFrame | None = None, done: int | None = None) -> DataFrame:
    """Versions that past load runs gave a dimension, from staged lines that carry load_at.

    A run compares each key's newest line so far with the key's open version, but only if
    that line is dated after the dimension's mark, the latest valid_start before the run.
    The lines are read once: each key keeps its newest line per run, at most one for each
    run, and these are folded in order.

    The marks depend on what earlier runs opened. They are found by folding with assumed
    marks and reading off the true ones until both agree; the first k marks are right
    after k rounds at the latest, usually all after two.

    existing, done: the dimension after the run at `done` (microseconds), to go on from
    there. Returns the changed rows only, as `replay_versions` does.
    """
    key, attrs = list(spec.key), [c for c in spec.columns if c not in spec.key]
    newest = _newest_by_load(lines, spec)
    if done is not None:
        newest = newest.filter(F.col("load") > done)
    line = F.struct(
        *("load", F.col(DATE).alias("d"), F.lit(False).alias("seeded")),
        *(F.lit(None).cast("string").alias("sgt"), F.lit(None).cast("timestamp").alias("vstart"), *attrs),
    )
    rows, mark = newest.select(*key, line.alias("e")), None
    if existing is not None:
        start = F.col("valid_start")
        seed = F.struct(F.lit(0).cast("long").alias("load"), utc_date(start).alias("d"), F.lit(True).alias("seeded"), F.col("sgt_key").alias("sgt"), start.alias("vstart"), *attrs)
        rows = existing.filter("is_active").select(*key, seed.alias("e")).unionByName(rows)
        mark = dimension_mark(existing)
    loads = rows.groupBy(*key).agg(F.array_sort(F.collect_list("e")).alias("loads")).checkpoint()
    runs = sorted(r[0] for r in loads.select(F.explode("loads.load")).filter("col > 0").distinct().collect())
    none_yet = dt.date(1000, 1, 1)

    def folded(marks: list[dt.date]) -> Column:
        after = F.map_from_arrays(F.lit(runs), F.lit(marks)) if runs else F.create_map()

        def step(opened: Column, x: Column) -> Column:
            last = F.try_element_at(opened, F.lit(-1))
            changed = F.size(opened) == 0
            for a in spec.tracked:
                changed = changed | _differs(last[a], x[a], null_safe=False)
            return F.when(x["seeded"] | ((x["d"] > after[x["load"]]) & changed), F.array_append(opened, x)).otherwise(opened)

        return F.aggregate("loads", F.slice("loads", 1, 0), step)

    marks, true = None, [mark or none_yet] * len(runs)
    while marks != true:
        marks = true
        opened = loads.select(F.explode(folded(marks)).alias("v")).filter("not v.seeded").groupBy("v.load").agg(F.max("v.d")).collect()
        latest, before, true = dict(map(tuple, opened)), mark or none_yet, []
        for run in runs:
            true.append(before)
            before = max(before, latest.get(run, before))
    return _changed_versions(loads, folded(marks), spec)
