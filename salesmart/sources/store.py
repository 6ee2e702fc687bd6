"""Tables kept as committed Parquet segments, for atomic appends and replacements.

Plain Parquet has no transactions, so a table is a folder of segments, each written by
one Spark job into its own folder:

    <table>/000001-base/    the whole table as of that write
    <table>/000002-delta/   rows appended after it
    <table>/000003-months/  all rows of some months, in place of what earlier segments hold of them
    <table>/000004-undo-2/  takes back every segment after the second

A segment becomes visible only once Spark's output committer has written its `_SUCCESS`
marker, which happens after every task's files are in place. A job that dies part-way
leaves a folder without the marker, which readers skip, so no partial rows are ever
visible; the retry takes the next number. The table is the latest committed base plus
every committed segment after it. Appends cost only the new rows; an upsert that touches
old rows rewrites their months, and replacing the table (a dimension update, a full
refresh) writes a new base. The previous version stays readable until the new one commits.

A segment may be split into hidden partition folders (the fact by month of its date, the
raw layer by month of its line date), so date predicates prune folders.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"

#: What Spark names the folder of rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """How a table's segments are laid out.

    partition: hidden (column, function building its expression) folders split by. cluster: columns,
    a date first, that rows are sorted by inside each folder, in files of whole days and about
    rows_per_file rows; empty means rows are written as they come, with no shuffle.
    """

    partition: tuple[tuple[str, Callable[[], Column]], ...] = ()
    cluster: tuple[str, ...] = ()
    max_records_per_file: int = 5_000_000
    rows_per_file: int = 500_000


def segment_number(path: str) -> int:
    return int(path.rsplit("/", 1)[1].split("-")[0])


class SegmentTable:
    """A table stored as committed Parquet segments under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, layout: Layout | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.layout = layout or Layout()
        self._written: list[str] = []

    # -- file system -------------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def _segment_dirs(self) -> list[tuple[int, str, bool, str]]:
        """(number, kind, committed, folder name) of every segment folder, ascending."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not status.isDirectory() or "-" not in name:
                continue
            number, kind = name.split("-")[:2]
            if not number.isdigit() or kind not in ("base", "delta", "months", "undo"):
                continue
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS))
            found.append((int(number), kind, committed, name))
        return sorted(found)

    def _committed(self) -> list[tuple[int, str, str]]:
        """(number, kind, folder name) of every committed segment that has not been taken back."""
        kept: list[tuple[int, str, str]] = []
        for number, kind, committed, name in self._segment_dirs():
            if committed and kind == "undo":
                last = int(name.rsplit("-", 1)[1])
                kept = [segment for segment in kept if segment[0] <= last]
            elif committed:
                kept.append((number, kind, name))
        return kept

    def snapshot(self) -> tuple[str, ...]:
        """Paths of the segments that make up the table now."""
        visible: list[str] = []
        for _, kind, name in self._committed():
            if kind == "base":
                visible = []
            visible.append(f"{self.path}/{name}")
        replaced = self._replaced(visible)
        return tuple(p for p in visible if not replaced[p] or not replaced[p].issuperset(self._months(p)))

    def _months(self, segment: str) -> list[str]:
        return self.partition_values(self.partition_columns[0], (segment,))

    def _replaced(self, segments: list[str] | tuple[str, ...]) -> dict[str, set[str]]:
        """For each segment, the months that later ones hold anew, from folder names only."""
        replaced, later = {}, set()
        for segment in reversed(segments):
            replaced[segment] = set(later)
            if segment.rsplit("/", 1)[1].split("-")[1] == "months":
                later.update(self._months(segment))
        return replaced

    def in_months(self, months: set[str]) -> Column:
        """Whether a row read with hidden=True lies in one of these month folders."""
        month = F.col(self.partition_columns[0])
        dated = F.coalesce(month.isin([dt.date.fromisoformat(m) for m in months if m != NO_MONTH]), F.lit(False))
        return dated | month.isNull() if NO_MONTH in months else dated

    def committed_tagged(self, tag: str) -> str | None:
        """The segment written with `tag`, if one has been committed, also if a compaction
        has since folded its rows into a new base."""
        for _, _, name in self._committed():
            if name.endswith(f"-{tag}"):
                return f"{self.path}/{name}"
        return None

    def exists(self) -> bool:
        return bool(self.snapshot())

    def partition_values(self, column: str, snapshot: tuple[str, ...] | None = None) -> list[str]:
        """Values of a hidden partition column present in the table, read from folder
        names only (no file is opened). At most one folder per value per segment."""
        jvm, fs, _ = self._fs()
        prefix = f"{column}="
        values = set()
        for seg in self.snapshot() if snapshot is None else snapshot:
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(seg)):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(prefix):
                    values.add(name[len(prefix):])
        return sorted(values)

    # -- reading -----------------------------------------------------------------
    @property
    def partition_columns(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.layout.partition)

    def _stored_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        for name, _ in self.layout.partition:
            fields.append(T.StructField(name, T.DateType(), True))
        return T.StructType(fields)

    def read(self, snapshot: tuple[str, ...] | None = None, hidden: bool = False) -> DataFrame:
        """The table's rows; hidden=True also returns the partition columns for pruning."""
        paths = self.snapshot() if snapshot is None else snapshot
        stored = self._stored_schema()
        if not paths:
            df = self.spark.createDataFrame([], stored)
        else:
            parts = [self.spark.read.schema(stored).parquet(p) for p in paths]
            replaced = self._replaced(paths)
            parts = [part.filter(~self.in_months(replaced[p])) if replaced[p] else part for part, p in zip(parts, paths, strict=True)]
            df = parts[0]
            for p in parts[1:]:
                df = df.unionByName(p)
        return df if hidden else df.select(*self.schema.fieldNames())

    # -- writing -----------------------------------------------------------------
    def _next_path(self, kind: str, tag: str | None = None) -> str:
        numbers = [n for n, _, _, _ in self._segment_dirs()]
        name = f"{(max(numbers) + 1 if numbers else 1):06d}-{kind}"
        return f"{self.path}/{name}" + (f"-{tag}" if tag else "")

    def _write(self, df: DataFrame, kind: str, tag: str | None = None) -> str:
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.layout.partition:
            out = out.select("*", *[expr().alias(name) for name, expr in self.layout.partition])
        if self.layout.cluster:
            out = self._by_whole_days(out).sortWithinPartitions(*self.partition_columns, *self.layout.cluster)
        path = self._next_path(kind, tag)
        writer = out.write.mode("errorifexists").option("maxRecordsPerFile", self.layout.max_records_per_file)
        if self.layout.partition:
            writer = writer.partitionBy(*self.partition_columns)
        writer.parquet(path)
        self._written.append(path)
        return path

    def _by_whole_days(self, rows: DataFrame) -> DataFrame:
        """Deal out the rows so that each task writes one file of about `rows_per_file` rows.

        A file holds whole days of one month, in order. A day that alone exceeds a file is dealt
        out by hash to several. A month of n rows thus ends in at most 1 + 2n / rows_per_file
        files. The rows are counted per day first, which reads only their dates; of the counts,
        as many as the calendar has days, every task gets a copy.
        """
        month, day, size = self.partition_columns[0], self.layout.cluster[0], self.layout.rows_per_file
        counts = rows.groupBy(F.col(month).alias("_month"), F.col(day).alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
        before = F.sum("_rows").over(Window.partitionBy("_month").orderBy("_day")) - F.col("_rows")
        days = counts.select(
            "_month", "_day", F.floor(before / size).alias("_file"), F.ceil(F.col("_rows") / size).alias("_parts")
        )
        # A day of several parts is the last of its file number: the next one begins a file or more later.
        files = Window.partitionBy("_month", "_file")
        first = F.row_number().over(files.orderBy("_day")) == 1
        days = days.withColumn("_tasks", F.when(first, F.max("_parts").over(files)).otherwise(0))
        tasks = F.sum("_tasks").over(Window.orderBy("_month", "_day"))
        days = days.withColumn("_end", tasks).withColumn("_first", F.col("_end") - F.max("_tasks").over(files)).checkpoint()
        same_day = F.col(month).eqNullSafe(F.col("_month")) & F.col(day).eqNullSafe(F.col("_day"))
        task = F.col("_first") + F.pmod(F.xxhash64(*self.layout.cluster), F.col("_parts"))
        dealt = rows.join(F.broadcast(days), same_day).repartitionById(days.agg(F.max("_end")).first()[0] or 1, task.cast("int"))
        return dealt.select(*rows.columns)

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        """Add rows as one new committed segment; `tag` names it for replay checks."""
        return self._write(df, "delta", tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> str:
        """Write the whole table as a new base; earlier segments stop being read."""
        return self._write(df, "base", tag)

    def replace_months(self, df: DataFrame) -> str:
        """Write all rows of the months that `df` falls in; what the table held of them stops being read."""
        return self._write(df, "months")

    def file_counts(self) -> DataFrame:
        """Per month folder, NULL for rows without a month: its rows and the data files that hold them."""
        month = self.partition_columns[0]
        rows = self.read(hidden=True).select(F.col(month).alias("month"), F.input_file_name().alias("file"))
        return rows.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").alias("files"))

    def compact(self) -> str | None:
        """Bring together what is spread over several segments, so that reads open few again.

        A table split by month has only those months rewritten that lie in more than one
        segment or, if it is clustered, in more files than their rows need; any other table
        is written as one base. Returns the new segment, or None when there is nothing to
        do. Readers of the older segments are not disturbed; see `remove_superseded`.
        """
        snapshot = self.snapshot()
        if not snapshot or (len(snapshot) == 1 and not self.layout.cluster):
            return None
        if not self.layout.partition:
            return self.replace(self.read(snapshot))
        replaced = self._replaced(snapshot)
        held = Counter(month for p in snapshot for month in set(self._months(p)) - replaced[p])
        spread = {month for month, segments in held.items() if segments > 1}
        if self.layout.cluster:
            needed = 1 + 2 * F.col("row_count") / self.layout.rows_per_file
            spread |= {str(r["month"] or NO_MONTH) for r in self.file_counts().filter(F.col("files") > needed).collect()}
        if not spread:
            return None
        rows = self.read(snapshot, hidden=True).filter(self.in_months(spread))
        return self._write(rows, "months")

    def restore(self, snapshot: tuple[str, ...]) -> None:
        """Take back everything written after an earlier snapshot; nothing is rewritten.

        Raises ValueError if a segment of that snapshot has been removed since.
        """
        if self.snapshot() == snapshot:
            return
        gone = set(snapshot) - {f"{self.path}/{name}" for _, _, name in self._committed()}
        if gone:
            raise ValueError(f"cannot go back, segments are gone: {sorted(gone)}")
        last = segment_number(snapshot[-1]) if snapshot else 0
        self.spark.createDataFrame([], self.schema).write.parquet(self._next_path("undo", str(last)))

    def remove_superseded(self, grace: dt.timedelta = dt.timedelta(0)) -> list[str]:
        """Remove segments that the table no longer consists of; returns their paths.

        Only segments that this object has written are removed, and none that carry a tag,
        as replay checks look for those. Nothing happens until the newest segment has been
        readable for `grace`: by then readers of the older ones should have ended.
        """
        jvm, fs, _ = self._fs()
        snapshot = self.snapshot()
        if not snapshot:
            return []
        newest = fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(snapshot[-1], SUCCESS)).getModificationTime()
        if dt.datetime.now().timestamp() < newest / 1000 + grace.total_seconds():
            return []
        old = [p for p in self._written if p not in snapshot and p.rsplit("/", 1)[1].count("-") == 1]
        for path in old:
            fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
        self._written = [p for p in self._written if p not in old]
        return old
