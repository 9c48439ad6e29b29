"""Chart tables stored as Parquet partitioned by week.

Loads rewrite only the partitions they touch: the new content of those
partitions is first written to the work folder (which also cuts lineage),
then moved in with a dynamic partition overwrite. Such an overwrite can't empty
a partition, so each rewritten one also gets a marker saying whether it holds
rows, and reading leaves out those marked empty. Markers outlast the process
that wrote them, so a restarted stream can still withdraw what it loaded before.

Rows of the append-only source keep a ``load_id`` (the page or batch they came
from). An append rewrites the weeks it touches with the rows they hold and
those of loads not seen there before. Replaying a load (after a restart, or a
replayed micro-batch) therefore adds nothing, and the number of files follows
the number of weeks, however many loads brought the rows.

A store can sit on top of a base folder of stored tables: its own folder then
holds only the weeks loads rewrote (and the appended loads), and reading a
table overlays those weeks on the base. Starting a store therefore copies
nothing, and a load costs what it touches, not the size of the table.

A write is repeatable: applying the same load twice leaves the same table.
Concurrent readers may briefly see a partition being replaced, which is
weaker than a transactional table format.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.operators.merge import null_safe_join
from hitparade.schemas import table_schema
from hitparade.session import written
from hitparade.sources.tables import read_chart, read_typed, tag_source

APPEND_SOURCES = ("bugs",)


def storage_schema(source: str) -> T.StructType:
    schema = table_schema(source)
    if source in APPEND_SOURCES:
        schema = T.StructType(schema.fields + [T.StructField("load_id", T.LongType())])
    return schema


class UnitTable:
    """A Parquet table rewritten unit by unit; a unit is one value of the columns it is partitioned by."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, unit: list[str]):
        self.spark, self.path, self.schema, self.unit = spark, path, schema, unit
        self._marks_path = path + "_units"

    def exists(self) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._marks_path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _put(self, rows: DataFrame, path: str) -> None:
        # One writer per unit (skewed ones are split by AQE) keeps the file count near the number of units.
        (rows.hint("rebalance", *self.unit).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.unit).parquet(path))

    def replace(self, rows: DataFrame, units: DataFrame | None = None) -> None:
        """Make ``rows`` the whole content of the units they fall in; those of ``units`` without rows become empty."""
        rows = written(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]), "new-units")
        filled = rows.select(*self.unit).distinct()
        marks = filled.withColumn("filled", F.lit(True))
        if units is not None:
            emptied = null_safe_join(units.select(*self.unit).distinct(), filled, self.unit, "left_anti")
            marks = marks.unionByName(emptied.withColumn("filled", F.lit(False)))
        marks = written(marks, "unit-marks")  # before the write below: ``units`` may come from this table
        self._put(rows, self.path)
        self._put(marks, self._marks_path)

    def marks(self) -> DataFrame:
        """Every unit ever rewritten, and whether it is ``filled``."""
        fields = [self.schema[name] for name in self.unit]
        return read_typed(self.spark, self._marks_path, T.StructType([*fields, T.StructField("filled", T.BooleanType())]))

    def read(self, units: DataFrame | None = None) -> DataFrame:
        """All rows, or only those of ``units``, whose folders alone are then read."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        rows = read_typed(self.spark, self.path, self.schema)
        if units is not None:
            units = written(units.select(*self.unit).distinct(), "wanted-units")
            wanted = units.collect()  # at most the units that one load touches
            for name in self.unit:
                rows = rows.filter(F.col(name).isin({u[name] for u in wanted} - {None}) | F.col(name).isNull())
            rows = null_safe_join(rows, units, self.unit, "left_semi")
        return null_safe_join(rows, self.marks().filter(~F.col("filled")), self.unit, "left_anti")

    def add(self, rows: DataFrame, id_col: str) -> None:
        """Add ``rows`` to what their units hold, without those whose ``id_col`` a unit holds already."""
        if not self.exists():
            self.replace(rows)
            return
        key = [*self.unit, id_col]
        held = self.read(rows)
        new = null_safe_join(rows.select(*self.schema.names), held.select(*key).distinct(), key, "left_anti")
        self.replace(held.unionByName(new))

    def exchange(self, rows: DataFrame, id_col: str, ids: DataFrame) -> None:
        """Put ``rows`` in the place of all rows with one of ``ids`` (``id_col`` and the unit)."""
        kept = null_safe_join(self.read(ids), ids.distinct(), [*self.unit, id_col], "left_anti")
        self.replace(kept.unionByName(rows.select(*self.schema.names)), ids)


class ChartStore:
    """The four chart tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.base_dir: str | None = None

    def _own(self, source: str) -> UnitTable:
        return UnitTable(self.spark, os.path.join(self.root, f"{source}_chart"), storage_schema(source), ["basedt"])

    def initialize_from(self, data_dir: str, sources=None) -> "ChartStore":
        """Use the stored chart tables in ``data_dir`` as the base the store's own weeks overlay."""
        self.base_dir = data_dir
        return self

    def read(self, source: str) -> DataFrame:
        """The table as it stands: the store's own weeks (and appended loads) over the base rows."""
        own = self._own(source)
        base = read_chart(self.spark, self.base_dir, source) if self.base_dir else None
        if not own.exists():
            return base if base is not None else self.spark.createDataFrame([], table_schema(source))
        rows = own.read().select(*table_schema(source).names)
        if base is None:
            return rows
        if source not in APPEND_SOURCES:
            base = null_safe_join(base, own.marks(), ["basedt"], "left_anti")
        return base.unionByName(rows)

    def read_tagged(self, source: str) -> DataFrame:
        return tag_source(self.read(source), source)

    def replace_weeks(self, source: str, rows: DataFrame, weeks: DataFrame | None = None) -> None:
        """Make ``rows`` the whole content of their weeks; those of ``weeks`` (``basedt``) without rows become empty."""
        self._own(source).replace(rows, weeks)

    def rewrite_loads(self, source: str, rows: DataFrame, id_col: str, loads: DataFrame) -> None:
        """Make ``rows`` the whole content of the ``loads`` (``basedt`` and ``id_col``) of an append-only table."""
        self._own(source).exchange(
            rows.withColumnRenamed(id_col, "load_id"), "load_id", loads.withColumnRenamed(id_col, "load_id"))

    def append_once(self, source: str, rows: DataFrame, id_col: str) -> None:
        """Append each ``id_col`` group at most once, however often this is called with it."""
        self._own(source).add(rows.withColumnRenamed(id_col, "load_id"), "load_id")

    def merge_counts(self) -> UnitTable:
        """Rows inserted and updated by each batch merged into a week."""
        schema = "basedt string, batch_id long, inserted long, updated long, total long"
        return UnitTable(self.spark, os.path.join(self.root, "_merge_counts"), T.StructType.fromDDL(schema), ["basedt"])

    def set_aside(self, rows: DataFrame) -> None:
        """Keep rows too wide for their table, whole, by source and week."""
        (rows.withColumn("reason", F.lit("too_long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "basedt").parquet(os.path.join(self.root, "_wide_rows")))

    def tables(self, sources) -> DataFrame:
        """The tables as one long entries table, tagged by source."""
        frames = [self.read_tagged(s) for s in sources]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
