"""The stored warehouse: raw layer, fact, six type 2 dimensions and calendar on disk.

`Warehouse.refresh` is the one entry point a scheduler calls. It loads raw, then
staging, then the warehouse tables, in that order:

1. raw: the first load takes export lines up to a cutoff; later loads append export
   lines dated after the raw layer's high-water mark. Rows are stamped and committed
   before anything reads them, so their random ids are fixed.
2. staging: a lazy projection over raw, never stored. The warehouse records up to which
   raw segment its tables are loaded; a later run stages only the segments after that one,
   once for all seven tables, and a run without new segments stages nothing.
3. fact and dimensions: first loads, or a merge (fact) and type 2 updates.
4. daily totals: the new segments' lines are added to them.
5. calendar: rebuilt.

Every table is a `SegmentTable`, so an interrupted run leaves every table readable as
it was; rerunning the refresh continues from the committed marks. `full_refresh`
rebuilds the warehouse from the whole raw layer, the recovery path after a failure, and
`undo_refresh` takes the last refresh back out of every table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.calendar import month_start, utc_date
from salesmart.operators.dimensions import DIMENSIONS, dim_barang_kemasan, dim_date
from salesmart.operators.fact import fact_delta, fact_projection, merge_upsert
from salesmart.operators.ingest import initial_cutoff, late_lines, line_date, stamp_rows, watermark_filter
from salesmart.operators.scd2 import dimension_mark, merge_versions, scd2_changes, scd2_initial
from salesmart.operators.staging import stage_sales
from salesmart.operators.totals import KEY, TOTALS_SCHEMA, add_up, daily_totals
from salesmart.schemas import EXPORT_NAMES, FACT_SCHEMA, RAW_SCHEMA, STG_SCHEMA
from salesmart.sources.store import NO_MONTH, Layout, SegmentTable, segment_number

RAW_LAYOUT = Layout(partition=(("line_month", lambda: month_start(line_date())),))
FACT_LAYOUT = Layout(
    partition=(("tgl_month", lambda: month_start(F.col("tgl_referensi"))),),
    cluster=("tgl_referensi", "kode_konsumen", "unique_key"),
)

WAREHOUSE_TABLES = (
    "fact_transaction", "dim_customer", "dim_barang", "dim_employee_sales", "dim_kota", "dim_pajak", "dim_panel", "dim_date",
)


#: The JVM compiles no method of more bytes. Spark's one method for a whole stage of wide lines
#: exceeds that and would be interpreted; with this limit Spark cuts such a stage into small methods.
COMPILED_METHOD_BYTES = 8000

#: Marks raw segments of lines that came after their day was loaded.
LATE = "late"


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


class Warehouse:
    """A warehouse stored under one root folder.

    It lowers the session's limit for generated methods to what the JVM compiles.
    """

    def __init__(self, spark: SparkSession, root: str, concurrent_loads: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.concurrent_loads = concurrent_loads
        limit = "spark.sql.codegen.hugeMethodLimit"
        spark.conf.set(limit, min(int(spark.conf.get(limit)), COMPILED_METHOD_BYTES))
        empty_stg = spark.createDataFrame([], STG_SCHEMA)
        self._progress = SegmentTable(spark, f"{self.root}/loaded_segments", T.StructType([T.StructField("segment", T.LongType())]))
        self._refreshes = SegmentTable(
            spark, f"{self.root}/refreshes", T.StructType.fromDDL("table_name string, segments array<string>")
        )
        self.tables: dict[str, SegmentTable] = {
            "daily_totals": SegmentTable(spark, f"{self.root}/daily_totals", T.StructType.fromDDL(TOTALS_SCHEMA)),
            "raw_sales": SegmentTable(spark, f"{self.root}/raw_sales", RAW_SCHEMA, RAW_LAYOUT),
            "fact_transaction": SegmentTable(spark, f"{self.root}/fact_transaction", FACT_SCHEMA, FACT_LAYOUT),
            "dim_date": SegmentTable(spark, f"{self.root}/dim_date", _nullable(dim_date(spark).schema)),
            "dim_barang_kemasan": SegmentTable(
                spark, f"{self.root}/dim_barang_kemasan", _nullable(dim_barang_kemasan(empty_stg).schema)
            ),
        }
        for name, spec in DIMENSIONS.items():
            schema = _nullable(scd2_initial(empty_stg, spec).schema)
            self.tables[name] = SegmentTable(spark, f"{self.root}/{name}", schema)

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    # -- raw layer ---------------------------------------------------------------------
    def adopt_raw(self, raw: DataFrame) -> None:
        """Seed the raw layer from an existing raw table (one-time copy)."""
        self.tables["raw_sales"].replace(raw)

    def raw_mark(self) -> dt.date | None:
        """Latest line date in the committed raw layer (None when empty)."""
        return self._newest_date("raw_sales", "line_month", line_date())

    def _newest_date(self, name: str, month_column: str, date_expr) -> dt.date | None:
        """Latest date of a month-partitioned table: the newest month folder is found from
        folder names, and only that month's rows are read."""
        store = self.tables[name]
        snapshot = store.snapshot()
        months = [m for m in store.partition_values(month_column, snapshot) if m != NO_MONTH]
        if not months:
            return None
        newest = dt.date.fromisoformat(months[-1])
        rows = store.read(snapshot, hidden=True).filter(F.col(month_column) == F.lit(newest))
        return rows.agg(F.max(date_expr).alias("m")).first()["m"]

    def load_raw(
        self, src: DataFrame, cutoff: dt.date | None = None, load_at: dt.datetime | None = None
    ) -> str | None:
        """Append the export lines the raw layer lacks; returns the committed segment, or
        None when there is nothing to append (a rerun adds no empty segment).

        An empty raw layer takes lines up to the cutoff (None: all dated lines); otherwise
        lines dated after the raw mark. The mark comes from committed segments only.
        """
        mark = self.raw_mark()
        rows = initial_cutoff(src, cutoff) if mark is None else watermark_filter(src, mark)
        if rows.isEmpty():
            return None
        stamp = load_at or dt.datetime.now(dt.timezone.utc)
        return self.tables["raw_sales"].append(stamp_rows(rows, load_at=F.lit(stamp).cast("timestamp")))

    def recover_late_lines(self, src: DataFrame, load_at: dt.datetime | None = None) -> DataFrame:
        """Load export lines that arrived after their day was loaded; returns them as stored.

        Late lines are export lines dated on or before the raw mark. Those the raw layer
        does not hold yet are found as a multiset difference on the 48 export columns
        (a line exported twice but loaded once is recovered once) and appended to the raw
        layer as a segment marked late. Of the raw layer, only the months that late lines
        fall in are read.

        Late segments are then merged into the fact. Dimensions keep their versions, as the
        newer lines of a key have already been compared; only keys they lack get a first
        version. A recovery that stopped after the append is completed by the next one or by
        the next refresh.
        """
        self.append_late_lines(src, load_at)
        pending = tuple(p for p in self.new_segments() if p.endswith(f"-{LATE}"))
        self._load_new_segments()
        self.add_daily_totals()
        return self.tables["raw_sales"].read(pending)

    def append_late_lines(self, src: DataFrame, load_at: dt.datetime | None = None) -> None:
        """Append the late export lines that the raw layer lacks to it, see `recover_late_lines`."""
        raw, mark = self.tables["raw_sales"], self.raw_mark()
        if mark is None:
            return
        missing = late_lines(src, mark).select(*EXPORT_NAMES).exceptAll(self.raw_near(late_lines(src, mark)).select(*EXPORT_NAMES)).checkpoint()
        if not missing.isEmpty():
            stamp = load_at or dt.datetime.now(dt.timezone.utc)
            raw.append(stamp_rows(missing, load_at=F.lit(stamp).cast("timestamp")), tag=LATE)

    def raw_near(self, lines: DataFrame) -> DataFrame:
        """The raw lines of the months that the given export lines fall in."""
        months = [r[0] for r in lines.select(month_start(line_date())).distinct().collect()]
        return self.tables["raw_sales"].read(hidden=True).filter(F.col("line_month").isin(months))

    def _load_late_lines(self, segments: tuple[str, ...]) -> None:
        late = self.tables["raw_sales"].read(segments)
        if self.tables["fact_transaction"].exists():
            self.merge_fact_rows(fact_projection(stage_sales(late)))
        self._run_independent([lambda n=n: self._add_missing_keys(n, late) for n in DIMENSIONS if self.tables[n].exists()])

    # -- progress ------------------------------------------------------------------------
    def _loaded_until(self) -> int | None:
        """Number of the last raw segment that the fact and the dimensions have taken in."""
        return self._progress.read().first()["segment"] if self._progress.exists() else None

    def _record_progress(self, segments: tuple[str, ...]) -> None:
        last = max(map(segment_number, segments), default=0)
        self._progress.replace(self.spark.createDataFrame([(last,)], self._progress.schema).coalesce(1))

    def new_segments(self) -> tuple[str, ...]:
        """Raw segments that the fact and the dimensions have not taken in yet."""
        until = self._loaded_until() or 0
        return tuple(p for p in self.tables["raw_sales"].snapshot() if segment_number(p) > until)

    def _load_new_segments(self) -> None:
        """Bring the fact and the dimensions up to date with the raw layer.

        The record of progress is written last. After a failure the same segments load
        again, which changes nothing where they had already arrived: the fact is merged by
        id, and a line that opened no version the first time equals its key's open one.
        """
        new, marks = self.new_segments(), None
        if all(self.tables[n].exists() for n in ("fact_transaction", *DIMENSIONS)):
            if not new:
                return
            marks = self.table_marks()
        late = tuple(p for p in new if p.endswith(f"-{LATE}"))
        usual = tuple(p for p in new if p not in late)
        if marks is None:
            self._run_independent([self.load_fact] + [lambda n=n: self.load_dimension(n) for n in DIMENSIONS])
        elif usual:
            lines = self.tables["raw_sales"].read(usual)
            if self._loaded_until() is None:  # tables loaded one by one: what is older than all of them has arrived
                known = [m for m in marks.values() if m is not None]
                lines = lines.filter(line_date() > F.lit(min(known))) if len(known) == len(marks) else lines
            batch = stage_sales(lines).checkpoint()
            self._run_independent(
                [lambda: self.load_fact(batch, mark=marks["fact_transaction"])]
                + [lambda n=n: self.load_dimension(n, batch, mark=marks[n]) for n in DIMENSIONS]
            )
        if late:
            self._load_late_lines(late)
        self._record_progress(new)

    def _totalled_until(self) -> int:
        """Number of the last raw segment in the daily totals, which each of their segments carries as its tag."""
        return max((int(p.rsplit("-", 1)[1]) for p in self.tables["daily_totals"].snapshot()), default=0)

    def add_daily_totals(self) -> None:
        """Add the lines of raw segments that the stored daily totals lack.

        The new totals and the mark of what they cover are committed as one segment, so a
        load that is run again adds nothing. Months rewritten by a compaction hold no new lines.
        """
        raw, until = self.tables["raw_sales"], self._totalled_until()
        new = tuple(p for p in raw.snapshot() if segment_number(p) > until and not (until and p.endswith("-months")))
        if new:
            self.tables["daily_totals"].append(daily_totals(stage_sales(raw.read(new))), tag=str(segment_number(new[-1])))

    def daily_totals(self) -> DataFrame:
        """The stored daily totals, those of all loads added up."""
        return add_up(self.read("daily_totals"), *KEY)

    def _add_missing_keys(self, name: str, raw: DataFrame) -> None:
        """Append a first version for each key of the raw lines that a dimension doesn't hold."""
        spec, store = DIMENSIONS[name], self.tables[name]
        known = store.read().select(*[F.col(k).alias(f"_k_{k}") for k in spec.key]).distinct()
        same_key = F.lit(True)
        for k in spec.key:
            same_key = same_key & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        new = scd2_initial(stage_sales(raw), spec).join(known, same_key, "left_anti").checkpoint()
        if not new.isEmpty():
            store.append(new)

    def staged(self, after: dt.date | None = None) -> DataFrame:
        """Staged raw lines, only those dated after `after` when given.

        The month predicate prunes the raw layer's month folders.
        """
        raw = self.tables["raw_sales"].read(hidden=True)
        if after is not None:
            raw = raw.filter(F.col("line_month") >= F.lit(after.replace(day=1)))
        staged = stage_sales(raw.drop("line_month"))
        return staged if after is None else staged.filter(F.col("tgl_referensi") > F.lit(after))

    # -- warehouse tables ----------------------------------------------------------------
    def fact_mark(self) -> dt.date | None:
        return self._newest_date("fact_transaction", "tgl_month", F.col("tgl_referensi"))

    def dimension_mark(self, name: str) -> dt.date | None:
        return dimension_mark(self.read(name))

    def load_fact(self, batch: DataFrame | None = None, mark: dt.date | None = None) -> None:
        """First load of the fact, or a merge of the lines dated after its mark.

        New lines usually carry new ids, so the merge appends a segment. Only when some
        delta id is already in the fact is the fact rewritten as an upsert.
        """
        store = self.tables["fact_transaction"]
        if not store.exists():
            store.replace(fact_projection(self.staged()))
            return
        mark = mark if mark is not None else self.fact_mark()
        source = batch if batch is not None else self.staged(after=mark)
        self.merge_fact_rows(fact_delta(source, mark))

    def merge_fact_rows(self, rows: DataFrame) -> None:
        """Upsert fact rows on unique_key; nothing is deleted.

        The rows are checkpointed once, and those already in the fact as they are, such as
        a replayed batch's, are left out. Months of the fact that hold an id of the rest are
        rewritten with the new rows in place of their namesakes; all other rows are appended
        as a segment.

        An id is minted once per raw line and raw lines are never rewritten, so a fact row
        with a delta row's id has that row's date: the id check reads only the month
        folders the delta covers (at most one value per calendar month is collected).
        """
        store = self.tables["fact_transaction"]
        delta = rows.checkpoint()
        months = [r[0] for r in delta.select(month_start(F.col("tgl_referensi"))).distinct().collect()]
        if not months:
            return
        fact = store.read(hidden=True)
        near = fact.filter(F.col("tgl_month").isin(months)).drop("tgl_month")
        namesakes = near.join(delta.select("unique_key"), "unique_key", "left_semi").select(*delta.columns)
        if namesakes.isEmpty():
            store.append(delta)
        elif (delta := delta.exceptAll(namesakes).checkpoint()).isEmpty():
            return
        else:
            month = month_start(F.col("tgl_referensi"))
            changed = {str(r[0] or NO_MONTH) for r in namesakes.join(delta, "unique_key", "left_semi").select(month).distinct().collect()}
            if not changed:
                store.append(delta)
                return
            inside = store.in_months(changed)
            delta = delta.withColumn("tgl_month", month)
            old, new, rest = fact.filter(inside).drop("tgl_month"), delta.filter(inside).drop("tgl_month"), delta.filter(~inside).drop("tgl_month")
            store.replace_months(merge_upsert(old, new, "unique_key"))
            if not rest.isEmpty():
                store.append(rest)

    def load_dimension(
        self, name: str, batch: DataFrame | None = None, null_safe: bool = False, mark: dt.date | None = None
    ) -> None:
        """First load of a type 2 dimension, or an update written only when it changes something."""
        spec = DIMENSIONS[name]
        store = self.tables[name]
        if not store.exists():
            store.replace(scd2_initial(self.staged(), spec))
            return
        existing = store.read()
        mark = mark if mark is not None else dimension_mark(existing)
        source = batch if batch is not None else self.staged(after=mark)
        changes = scd2_changes(source, existing, spec, mark=mark, null_safe=null_safe).checkpoint()
        if not changes.isEmpty():
            store.replace(merge_versions(existing, changes))

    def load_calendar(self) -> None:
        self.tables["dim_date"].replace(dim_date(self.spark))

    def load_packaging(self) -> None:
        """Rebuild the packaging table whole from every staged line."""
        self.tables["dim_barang_kemasan"].replace(dim_barang_kemasan(self.staged()))

    def table_marks(self) -> dict[str, dt.date | None] | None:
        """Marks of the fact and the six dimensions, or None while any table is not loaded
        yet. The fact's mark reads only its newest month folder; the six dimension marks
        are computed in one job."""
        names = ("fact_transaction", *DIMENSIONS)
        if not all(self.tables[n].exists() for n in names):
            return None
        parts = [self.spark.createDataFrame([("fact_transaction", self.fact_mark())], "name string, mark date")]
        for name in DIMENSIONS:
            parts.append(self.read(name).agg(F.max(utc_date(F.col("valid_start"))).alias("mark"))
                         .select(F.lit(name).alias("name"), "mark"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return {r["name"]: r["mark"] for r in out.collect()}

    def refresh(self, src: DataFrame | None = None, cutoff: dt.date | None = None, full_refresh: bool = False) -> DataFrame:
        """Run raw, staging and warehouse loads in order; returns row counts per table."""
        self._remember_tables()
        if src is not None:
            self.load_raw(src, cutoff=cutoff)
        if full_refresh:
            return self.full_refresh()
        self._load_new_segments()
        self.add_daily_totals()
        self.load_calendar()
        return self.row_counts(("raw_sales", *WAREHOUSE_TABLES))

    def _remember_tables(self) -> None:
        """Note what every table consists of before a refresh, so that it can be undone."""
        rows = [(name, list(table.snapshot())) for name, table in self._restorable().items()]
        self._refreshes.append(self.spark.createDataFrame(rows, self._refreshes.schema).coalesce(1))

    def _restorable(self) -> dict[str, SegmentTable]:
        return {**self.tables, "loaded_segments": self._progress}

    def undo_refresh(self) -> bool:
        """Take the last refresh, and all that was written since, back out of every table.

        Rows it added are gone, versions it closed are open again, and the next refresh works
        as if it had never run. No row is rewritten: each table returns to the segments it had.
        The note of the refresh goes last, so an undo that stopped part-way can be run again.
        Called once more, it undoes the refresh before. Returns False if there is none.
        """
        refreshes = self._refreshes.snapshot()
        if not refreshes:
            return False
        before = {r["table_name"]: tuple(r["segments"]) for r in self._refreshes.read(refreshes[-1:]).collect()}
        for name, table in self._restorable().items():
            table.restore(before[name])
        self._refreshes.restore(refreshes[:-1])
        return True

    def _run_independent(self, loads: list) -> None:
        """Run loads that touch different tables; with `concurrent_loads` > 1 their Spark
        jobs are submitted side by side so small tables do not leave the cluster idle.
        A failure in any load is raised after the others finish."""
        if self.concurrent_loads <= 1:
            for load in loads:
                load()
            return
        with ThreadPoolExecutor(max_workers=self.concurrent_loads) as pool:
            for future in [pool.submit(load) for load in loads]:
                future.result()

    def full_refresh(self) -> DataFrame:
        """Rebuild every warehouse table from the whole raw layer; raw is not rewritten."""
        segments, staged = self.tables["raw_sales"].snapshot(), self.staged()
        loads = [lambda: self.tables["fact_transaction"].replace(fact_projection(staged))] + [
            lambda n=n, spec=spec: self.tables[n].replace(scd2_initial(staged, spec)) for n, spec in DIMENSIONS.items()
        ]
        self._run_independent([*loads, self.load_calendar])
        self._record_progress(segments)
        return self.row_counts(WAREHOUSE_TABLES)

    def compact(self, names: tuple[str, ...] = ("raw_sales", "fact_transaction")) -> dict[str, str | None]:
        """Bring together the segments of the given tables, see `SegmentTable.compact`.

        The raw layer's new segment holds no new lines, so it counts as loaded if all
        before it were; otherwise its lines are compared once more. Lines that the daily
        totals lack are added to them first, and the totals of all loads are folded into one.
        """
        if "raw_sales" in names:
            self.add_daily_totals()
            if len(self.tables["daily_totals"].snapshot()) > 1:
                self.tables["daily_totals"].replace(self.daily_totals(), tag=str(self._totalled_until()))
        written, loaded = {}, self._loaded_until() is not None and not self.new_segments()
        for name in names:
            written[name] = self.tables[name].compact()
            if name == "raw_sales" and written[name] and loaded:
                self._record_progress((written[name],))
        return written

    def row_counts(self, names: tuple[str, ...]) -> DataFrame:
        """table_name, row_count and active_rows (NULL for tables without versions), in one job."""
        parts = []
        for name in names:
            df = self.read(name)
            active = F.count_if(F.col("is_active")) if "is_active" in df.columns else F.lit(None).cast("bigint")
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), active.alias("active_rows")).select(
                F.lit(name).alias("table_name"), "row_count", "active_rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        rows = [tuple(r) for r in out.collect()]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, active_rows bigint")

    def marks(self) -> DataFrame:
        """Each table's high-water mark: the date after which its next load takes lines."""
        rows = [("raw_sales", self.raw_mark()), ("fact_transaction", self.fact_mark())]
        rows += [(name, self.dimension_mark(name)) for name in DIMENSIONS]
        return self.spark.createDataFrame(rows, "table_name string, mark date")
