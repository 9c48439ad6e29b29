"""Structured Streaming over the landing area and the staged rows.

Each job reads its input as a file stream with a fixed schema and applies
every micro-batch with ``foreachBatch``:

1. what the micro-batch brought is added to a *landed* table (pages as their
   parsed rows, by source and week; staged rows by batch), where a replayed
   micro-batch (after a restart) adds nothing;
2. the chart weeks the micro-batch touches are recomputed from the starting
   tables and *everything landed so far* for those weeks, with the same
   functions the batch loads use, and only those week partitions are
   rewritten.

Because step 2 recomputes a week from all its landed input, the final tables
do not depend on how pages or rows fall into micro-batches, on their arrival
order, or on restarts: they equal one batch load of everything. The
checkpoint (offsets and commits) lives in the job's ``work`` folder, next to its
tables: called again with the same folder, a job goes on where it stopped.
Without one it starts anew under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitparade.functions.dates import parse_basedt
from hitparade.operators.conform import conform_rows
from hitparade.operators.merge import null_safe_join
from hitparade.plans import loads
from hitparade.plans.analytics import weekly_composite_chart_of
from hitparade.plans.ingest import status_from_yields
from hitparade.schemas import ALL_SOURCES, MARKET_SOURCE, PAGE_SCHEMA, STAGED_SCHEMA
from hitparade.session import new_work_dir, written
from hitparade.sinks.store import ChartStore, UnitTable
from hitparade.sources.parsed import FETCH_SCHEMA, PARSED_SCHEMA, page_yields, parse_pages
from hitparade.sources.tables import read_chart, read_typed, table_path

BATCH_COL = "_micro_batch"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


class Landed:
    """Everything a stream has delivered, one partition per micro-batch (replays overwrite)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def record(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(self.path))

    def read(self) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.LongType())])
        return read_typed(self.spark, self.path, schema).drop(BATCH_COL)


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_landed_pages(spark: SparkSession, data_dir: str, work: str, on_update=None,
                        files_per_trigger: int | None = None, pages_path: str | None = None,
                        sources=ALL_SOURCES) -> ChartStore:
    """Stream the landing area into a store started from ``data_dir``; resumable from ``work``.

    A page's HTML is read once, when it lands. Its chart rows are kept by source and week, and a
    micro-batch reads those of the weeks it touches. ``on_update(store, batch, batch_id)``
    runs after each micro-batch.
    """
    store = ChartStore(spark, os.path.join(work, "tables")).initialize_from(data_dir, ALL_SOURCES)
    landed = UnitTable(spark, os.path.join(work, "landed"), PARSED_SCHEMA, ["source", "basedt"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = written(parse_pages(batch.filter(F.col("source").isin(*sources))), "parsed-pages")
        landed.add(parsed, "page_id")
        loads.load_parsed_pages(store, landed.read(parsed), data_dir, sources)
        if on_update is not None:
            on_update(store, batch, batch_id)

    stream = read_stream(spark, pages_path or table_path(data_dir, "chart_pages"), PAGE_SCHEMA, files_per_trigger)
    _run(stream, apply, os.path.join(work, "checkpoint"))
    return store


def ingest_landed_pages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Load landed pages continuously into the four chart tables; the tables once all pages are in."""
    work = work or new_work_dir(spark, "ingest_landed_pages")
    store = stream_landed_pages(spark, data_dir, work)
    return store.tables(ALL_SOURCES)


def streaming_composite_chart(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Keep the composite weekly chart current while pages land; the chart once all pages are in.

    The chart is stored partitioned by week; each micro-batch recomputes only
    the weeks it touched, since a week's composite depends on that week alone.
    """
    work = work or new_work_dir(spark, "streaming_composite_chart")
    schema = T.StructType.fromDDL(
        "basedt date, music_name string, artist_name string, avg_score double, integrated_rank int")
    chart = UnitTable(spark, os.path.join(work, "composite"), schema, ["basedt"])
    store = ChartStore(spark, os.path.join(work, "tables")).initialize_from(data_dir)
    chart.replace(weekly_composite_chart_of(store.tables(ALL_SOURCES)))

    def refresh(store: ChartStore, batch: DataFrame, batch_id: int) -> None:
        weeks = written(batch.select("basedt").distinct(), "touched-weeks")
        rows = null_safe_join(store.tables(ALL_SOURCES), weeks, ["basedt"], "left_semi")
        chart.replace(weekly_composite_chart_of(rows), weeks.select(parse_basedt("basedt").alias("basedt")))

    stream_landed_pages(spark, data_dir, work, on_update=refresh)
    return chart.read()


YIELD_SCHEMA = T.StructType([
    *[field for field in FETCH_SCHEMA if field.name != "no_data"], T.StructField("rows", T.LongType())])


def streaming_ingest_status(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Maintain the crawl report while pages land; the report once all pages are in.

    Each page is extracted once, when it lands; its yield (rows, broken, no
    html) is kept in a small table without the html, and the report is
    recomputed from that table, so a late refetch supersedes earlier fetches.
    """
    work = work or new_work_dir(spark, "streaming_ingest_status")
    yields = Landed(spark, os.path.join(work, "yields"), YIELD_SCHEMA)
    status_path = os.path.join(work, "status")
    markets = read_chart(spark, data_dir, MARKET_SOURCE).select("country_code").distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        yields.record(page_yields(parse_pages(batch)), batch_id)
        status = status_from_yields(yields.read(), markets)
        status.write.mode("overwrite").parquet(status_path)

    stream = read_stream(spark, table_path(data_dir, "chart_pages"), PAGE_SCHEMA)
    _run(stream, apply, os.path.join(work, "checkpoint"))
    return spark.read.schema("source string, country_code string, basedt string, status string, row_count long") \
        .parquet(status_path)


STAGED_KEY = "batch_id"


BUCKETS = 64  # staged batches are spread over this many buckets of landed and validated rows


def _bucket(col: str = STAGED_KEY) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def stream_staged_rows(spark: SparkSession, data_dir: str, work: str, files_per_trigger: int | None = None,
                       staged_path: str | None = None) -> ChartStore:
    """Stream staged rows into a store started from ``data_dir``; resumable from ``work``.

    Landed rows and their validation are kept per bucket of batch ids. A
    micro-batch re-validates only the buckets of the batches it touched (a
    batch is validated as a whole, since its key check spans all its rows),
    and reloads only the weeks those batches hold.
    """
    store = ChartStore(spark, os.path.join(work, "tables")).initialize_from(data_dir, ALL_SOURCES)
    landed_path = os.path.join(work, "landed")
    conformed_path = os.path.join(work, "conformed")
    landed_schema = T.StructType(STAGED_SCHEMA.fields + [T.StructField("_bucket", T.IntegerType()),
                                                         T.StructField(BATCH_COL, T.LongType())])
    conformed_schema = T.StructType(conform_rows_schema().fields + [T.StructField("_bucket", T.IntegerType())])
    base = {s: read_chart(spark, data_dir, s) for s in ALL_SOURCES}

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_bucket", _bucket()).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket", BATCH_COL).parquet(landed_path))
        touched = batch.select(STAGED_KEY).distinct()
        buckets = [r["_bucket"] for r in touched.select(_bucket().alias("_bucket")).distinct().collect()]
        rows = read_typed(spark, landed_path, landed_schema).filter(F.col("_bucket").isin(buckets))
        conformed = conform_rows(rows.drop("_bucket", BATCH_COL))
        (conformed.withColumn("_bucket", _bucket()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(conformed_path))
        validated = read_typed(spark, conformed_path, conformed_schema).drop("_bucket")
        loads.apply_staged(store, validated, ALL_SOURCES, base=base, touched_batches=touched)

    stream = read_stream(spark, staged_path or table_path(data_dir, "staged_rows"), STAGED_SCHEMA, files_per_trigger)
    _run(stream, apply, os.path.join(work, "checkpoint"))
    return store


def quarantined(work: str, spark: SparkSession) -> DataFrame:
    """Rows the staged stream rejected, with their reason."""
    schema = T.StructType(conform_rows_schema().fields + [T.StructField("_bucket", T.IntegerType())])
    return read_typed(spark, os.path.join(work, "conformed"), schema).filter(~F.col("valid")).drop("_bucket")


def streaming_load_staged(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Load staged batches as they arrive, each exactly once; the four tables once all rows are in."""
    work = work or new_work_dir(spark, "streaming_load_staged")
    return stream_staged_rows(spark, data_dir, work).tables(ALL_SOURCES)


def conform_rows_schema() -> T.StructType:
    return T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("source", T.StringType()),
        T.StructField("country_code", T.StringType()), T.StructField("basedt", T.StringType()),
        T.StructField("music_id", T.StringType()), T.StructField("music_name", T.StringType()),
        T.StructField("music_rank", T.IntegerType()), T.StructField("artist_name", T.StringType()),
        T.StructField("staged_at", T.TimestampType()), T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ])
