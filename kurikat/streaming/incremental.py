"""Incremental versions of the catalog jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder (which files were read, and keyed state),
so it can be stopped at any point and started again without loss or duplicates:

* row-wise outputs use Spark's file sink, which commits each micro-batch exactly once;
* keyed running results are written by ``foreachBatch`` to an append-only log tagged with the
  batch id. A replayed batch writes the same rows again; readers take one row per key and
  batch, so replays never double-count and nothing is ever deleted.

Sources are folders of Parquet files that arrive over time, however old their modification
times are. Rows are known by their id, which Spark keeps as distributed state in the checkpoint
(or, for the daily arrivals, in the table of lines), so a row that is delivered again in another
file counts once. ``run`` drives a stream with the
``availableNow`` trigger: everything present is processed, then the query stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kurikat.functions.lists import decode_list, explode_items
from kurikat.functions.text import fold, strip
from kurikat.operators.ordering import max_before
from kurikat.operators.prepare import PREPARED_MATERIAL_COLUMNS, prepare_materials
from kurikat.plans import batch_search as B

MATERIAL_EXPORT_SCHEMA = (
    "row_id BIGINT, export_file STRING, exported_at TIMESTAMP, resource_title STRING, description STRING, "
    "subject STRING, cyklus STRING, keywords STRING, standard STRING, link STRING, resource_type STRING"
)
CATALOG_SEARCH_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, query STRING, subject STRING, cycle STRING, "
    "standard_id STRING, page INT, page_size INT"
)
DAY_SECONDS = 86_400
MAX_FILE_AGE = "36500d"
BATCH_BYTES = 1 << 30


# ---------------------------------------------------------------- plumbing


def file_stream(spark: SparkSession, source_dir: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over Parquet files arriving in ``source_dir``, oldest first.

    Every batch has a fixed cost, so it takes as many waiting files as ``batch_bytes`` hold, one at least."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # By default, files a week older than the newest one are passed over.
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(source_dir)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def append_log(path: str):
    """A ``foreachBatch`` function appending each batch, tagged with its id, to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Resolve an update log to the value of the latest batch per key."""
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_batch")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


# ---------------------------------------------------------------- materials


def prepare_materials_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append every arriving export line, prepared, to the materials table exactly once."""
    prepared = prepare_materials(file_stream(spark, source_dir, MATERIAL_EXPORT_SCHEMA).dropDuplicates(["row_id"]))
    run(
        prepared.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(table_dir).select(*PREPARED_MATERIAL_COLUMNS)


def link_counts_stream(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str) -> DataFrame:
    """Running occurrence counts per standard ID; returns the current counts."""

    def count(batch: DataFrame, batch_id: int) -> None:
        links = explode_items(batch, decode_list("standard"), "id")
        append_log(log_dir)(links.groupBy("id").agg(F.count(F.lit(1)).alias("links")), batch_id)

    run(
        file_stream(spark, source_dir, MATERIAL_EXPORT_SCHEMA)
        .select("row_id", "standard")
        .dropDuplicates(["row_id"])
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if not _exists(spark, log_dir):
        return spark.createDataFrame([], "id string, material_count long")
    return spark.read.parquet(log_dir).dropDuplicates(["_batch", "id"]).groupBy("id").agg(F.sum("links").alias("material_count"))


def standard_usage_stream(
    spark: SparkSession, source_dir: str, standards: DataFrame, log_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Running counts for the IDs of the standards export, zero included."""
    ids = standards.select("id").filter(F.col("id").isNotNull()).distinct()
    counts = link_counts_stream(spark, source_dir, log_dir, checkpoint_dir)
    return ids.join(counts, "id", "left").select("id", F.coalesce("material_count", F.lit(0)).cast("long").alias("material_count"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def saved_search_alerts(
    spark: SparkSession, source_dir: str, requests: DataFrame, log_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Alerts (query_norm, row_id) for arriving materials that contain a saved folded query."""
    saved = B.normalize_requests(requests).select("query_norm").filter(F.col("query_norm") != "").distinct()
    saved = saved.checkpoint(eager=True)

    def alert(batch: DataFrame, batch_id: int) -> None:
        matches = B.text_matches(prepare_materials(batch), saved)
        append_log(log_dir)(matches, batch_id)

    run(
        file_stream(spark, source_dir, MATERIAL_EXPORT_SCHEMA)
        .writeStream.foreachBatch(alert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if not _exists(spark, log_dir):
        return spark.createDataFrame([], "query_norm string, row_id long")
    return spark.read.parquet(log_dir).select("query_norm", "row_id").distinct()


def export_arrivals_daily(spark: SparkSession, source_dir: str, lines_dir: str, checkpoint_dir: str) -> DataFrame:
    """Lines and late lines per UTC export day and file.

    A line is late when its export time is before the latest export time of any line with a
    smaller row_id. A file that arrives out of order can so make lines of earlier files late:
    the stream appends each line's three narrow columns, and lines are judged over all of them.
    That pass also leaves out lines delivered again, so the stream itself needs no keyed state.
    """
    run(
        file_stream(spark, source_dir, MATERIAL_EXPORT_SCHEMA)
        .select("row_id", "export_file", "exported_at", F.current_timestamp().alias("read_at"))
        .writeStream.format("parquet")
        .option("path", lines_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    first = F.min_by(F.struct("export_file", "exported_at"), "read_at").alias("line")
    lines = spark.read.parquet(lines_dir).groupBy("row_id").agg(first).select("row_id", "line.*")
    lines = max_before(lines, [F.col("row_id")], "exported_at", "_before")
    return lines.groupBy(_day(F.col("exported_at")).alias("day"), "export_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("exported_at") < F.col("_before")).alias("late_lines")
    )


# ---------------------------------------------------------------- search requests


def search_request_stream(
    spark: SparkSession, source_dir: str, materials: DataFrame, log_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Answer arriving requests (match count, pages, page in range) against a fixed catalog."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        summary = B.batch_summary(B.normalize_requests(batch), materials)
        append_log(log_dir)(summary, batch_id)

    run(
        file_stream(spark, source_dir, CATALOG_SEARCH_SCHEMA)
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if not _exists(spark, log_dir):
        return spark.createDataFrame([], "request_id long, match_count long, page_count long, page_in_range boolean")
    return latest(spark.read.parquet(log_dir), ["request_id"], ["match_count", "page_count", "page_in_range"])


def _last_watermark(query: StreamingQuery, log_dir: str, spark: SparkSession):
    """The event-time watermark after this run, kept in a small log so a run with no new data
    still knows it. Returns a timestamp string or None before any data."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    log = f"{log_dir}/_watermark"
    if mark:
        batch = int(progress.get("batchId", 0))
        spark.createDataFrame([(batch, mark)], "_batch long, watermark string").write.mode("append").parquet(log)
        return mark
    if _exists(spark, log):
        row = spark.read.parquet(log).orderBy(F.col("_batch").desc()).limit(1).collect()
        return row[0].watermark if row else None
    return None


def search_demand_daily(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, late_days: int = 7) -> DataFrame:
    """Requests per UTC day and folded query; requests up to ``late_days`` late still count.

    Day windows are keyed state with an event-time watermark ``late_days`` behind the latest
    request: a day is emitted once, with its final count, when no request can still arrive for
    it (append mode into the exactly-once file sink), and its state is dropped. The returned
    table adds the days still open at the end of the input, counted from the recent tail of
    the source (a time filter pushed into the scan), so it covers every request.
    """
    complete_dir = f"{log_dir}/complete"
    stream = file_stream(spark, source_dir, CATALOG_SEARCH_SCHEMA).withWatermark("requested_at", f"{late_days} days")
    stream = stream.dropDuplicates(["request_id", "requested_at"])
    daily = stream.groupBy(F.window("requested_at", "1 day").alias("w"), strip(fold("query")).alias("query_norm")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("request_id").alias("first_request_id")
    )
    out = daily.select(_day(F.col("w.start")).alias("day"), "query_norm", "requests", "first_request_id")
    query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", complete_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    mark = _last_watermark(query, log_dir, spark)
    schema = "day date, query_norm string, requests bigint, first_request_id bigint"
    complete = spark.read.schema(schema).parquet(complete_dir) if _exists(spark, complete_dir) else spark.createDataFrame([], schema)
    source = spark.read.schema(CATALOG_SEARCH_SCHEMA).parquet(source_dir)
    if mark is not None:
        # Days whose window has not closed start after watermark - 1 day.
        source = source.filter(F.col("requested_at") >= F.to_timestamp(F.lit(mark)) - F.expr("INTERVAL 1 DAY"))
    tail = source.dropDuplicates(["request_id"]).select(_day(F.col("requested_at")).alias("day"), strip(fold("query")).alias("query_norm"), "request_id")
    open_days = (
        tail.join(complete.select("day").distinct(), "day", "left_anti")
        .groupBy("day", "query_norm")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("request_id").alias("first_request_id"))
    )
    result = complete.unionByName(open_days)
    return result.select("day", "query_norm", F.col("requests").cast("long"), F.col("first_request_id").cast("long"))
