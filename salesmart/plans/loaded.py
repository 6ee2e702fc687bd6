"""The loaded warehouse of a folder of source tables, stored once and read by every report.

The fact is kept in month folders and the dimensions as small tables, so a report scans
the fact once, a period reads only its months, and Spark knows the dimensions' real sizes.
A table is written when a report first needs it, under the session's checkpoint folder,
and serves all later reports of the session for as long as the source files stay the same.
"""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.fact import fact_projection
from salesmart.plans.inputs import SalesTables
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.tables import scratch_dir

_warehouses: dict[tuple, Warehouse] = {}
_writing = Lock()


def source_state(spark: SparkSession, paths: list[str]) -> tuple:
    """Size, number of files and time of change of each path: two calls for a table, however many files it has."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(conf)
        size = fs.getContentSummary(root)
        found.append((path, size.getLength(), size.getFileCount(), fs.getFileStatus(root).getModificationTime()))
    return tuple(found)


class LoadedTables(SalesTables):
    """Source tables whose loaded lines and current dimensions are read from storage."""

    @cached_property
    def _key(self) -> tuple:
        state = source_state(self.spark, [self.path("raw_sales"), self.path("src_sales")])
        return self.spark.sparkContext.applicationId, state

    @property
    def warehouse(self) -> Warehouse:
        if self._key not in _warehouses:
            _warehouses[self._key] = Warehouse(self.spark, scratch_dir(self.spark, "loaded"))
        return _warehouses[self._key]

    def serve_from(self, warehouse: Warehouse) -> None:
        """Let this session's reports read a warehouse that already holds these source tables."""
        _warehouses[self._key] = warehouse

    def _stored(self, name: str, derive) -> DataFrame:
        table = self.warehouse.tables[name]
        with _writing:
            if not table.exists():
                table.replace(derive())
        return table.read(hidden=True)

    @cached_property
    def lines(self) -> DataFrame:
        """Every line of the fact after the incremental load, with its month folder `tgl_month`."""
        return self._stored("fact_transaction", lambda: fact_projection(SalesTables(self.spark, self.folder).lines))

    def current_dimension(self, name: str, null_safe: bool = False) -> DataFrame:
        if null_safe:
            return super().current_dimension(name, null_safe)
        return self._stored(name, lambda: SalesTables(self.spark, self.folder).current_dimension(name))
