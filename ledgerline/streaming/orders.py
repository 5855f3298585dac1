"""Structured Streaming jobs over landed order lines and feed files.

Sources are folders that a landing process fills with files: Parquet files of
order lines, or raw feed files. Spark's file source remembers which files it
has read in the query's checkpoint, and every sink here is either Spark's file
sink (whose log commits each micro-batch exactly once) or a complete result
overwritten per batch, so a query stopped at any point and started again with
the same checkpoint neither skips nor repeats input.

Each ``start_*`` function starts a query and returns it; :func:`run_available`
processes whatever has landed and stops, as a scheduled run would.

Stateful steps:

* orphan alerts drop exact repeats with Spark's streaming deduplication;
* landing lag keeps one running aggregate per landing day;
* daily profit groups lines by order date but closes a day by the landing
  clock (the latest ``ingested_at``), which a built-in aggregation cannot
  express; each micro-batch merges its per-date sums into a table of open
  dates kept per micro-batch;
* deduplication by ``row_id`` looks each micro-batch's keys up among the lines
  it has already written, so it keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.rules import parse_day_first, utc_date, utc_midnight_micros
from ledgerline.operators.facts import silver_orders
from ledgerline.sources import order_feed

ORDER_LINE_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, product_id string, quantity bigint, price double, discount double, "
    "profit double, ingested_at timestamp"
)
ORDER_LINE_COLUMNS = [c.strip().split(" ")[0] for c in ORDER_LINE_SCHEMA.split(",")]

# A line is on time when it lands before 00:00 UTC of this many days after its order date.
ALLOWANCE_DAYS = 31


def order_line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Order lines as a stream of the Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def feed_file_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None, bytes_per_trigger: int = 256 << 20
) -> DataFrame:
    """Raw feed files landing in ``landing`` (one folder per file name), one row per file.

    A micro-batch takes files up to ``bytes_per_trigger``, so many small files cost no more micro-batches than a few
    large ones; or it takes ``files_per_trigger`` files, if that is given.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    files = reader.schema("value string, file_name string").load(landing)
    return files.select("file_name", F.col("value").alias("body"))


def with_audit(df: DataFrame) -> DataFrame:
    """Audit columns stamped with the micro-batch's time."""
    return df.withColumns({"inserted_at": F.current_timestamp(), "updated_at": F.current_timestamp()})


def _to_files(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything that had landed when it started."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


# --- enrichment and alerts: stateless or built-in state ---------------------------------


def start_silver_orders(
    lines: DataFrame, customers_silver: DataFrame, products_silver: DataFrame, path: str, checkpoint: str
) -> StreamingQuery:
    """Append each landed line, enriched as silver orders define it, with its row_id and ingested_at.

    The dimensions are static tables joined to every micro-batch; Spark
    broadcasts them when they are small and shuffles otherwise.
    """
    enriched = silver_orders(customers_silver, products_silver, lines, keep_line_keys=True)
    return _to_files(with_audit(enriched), path, checkpoint, "silver_orders_stream")


def start_orphan_alerts(lines: DataFrame, products_raw: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct landed line whose product key matches no catalog key."""
    keys = products_raw.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    orphans = lines.join(keys, "product_id", "left_anti").select(*ORDER_LINE_COLUMNS)
    return _to_files(with_audit(orphans.dropDuplicates(ORDER_LINE_COLUMNS)), path, checkpoint, "orphan_alerts")


# --- landing lag: a running aggregate per landing day ------------------------------------


def landing_lag(lines: DataFrame) -> DataFrame:
    """Lines, dated lines, late lines and the largest lag per UTC landing day."""
    order_day = parse_day_first("order_date")
    landing_day = utc_date("ingested_at")
    lag = F.datediff(landing_day, order_day)
    return (
        lines.withColumn("landing_date", landing_day)
        .withColumn("_lag", lag)
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("_lag").alias("dated_lines"),
            F.count_if(F.col("_lag") >= 30).alias("late_lines"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def start_landing_lag(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep the per-day result in ``path``, rewritten whole after every micro-batch.

    The state holds one row per landing day, and a rerun micro-batch rewrites
    the same complete result, so the overwrite is safe to repeat.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        landing_lag(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName("landing_lag")
        .trigger(availableNow=True)
        .start()
    )


# --- daily profit closed by the landing clock ---------------------------------------------

_OPEN_DAYS_SCHEMA = "order_date date, lines long, cents long, priced long, endless double"
_CLOCK_SCHEMA = "clock timestamp"


def on_time(col_order_date: str = "order_date") -> Column:
    """True when a line landed before 00:00 UTC of the order date plus the allowance."""
    limit = utc_midnight_micros(F.date_add(F.col(col_order_date), ALLOWANCE_DAYS))
    return F.unix_micros(F.col("ingested_at")) < limit


def _day_totals(lines: DataFrame) -> DataFrame:
    """Running totals per order date; profits have two decimals and are added as integer cents.

    Profits that are no finite numbers are added apart, as doubles.
    """
    profit = F.col("profit_rounded")
    finite = F.abs(profit) < F.lit(float("inf"))  # NaN is above infinity
    known = F.when(finite, profit)
    return lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.round(known * 100).cast("long")), F.lit(0)).alias("cents"),
        F.count(known).alias("priced"),
        F.sum(F.when(~finite, profit)).alias("endless"),
    )


def _merged_days(parts: DataFrame) -> DataFrame:
    """One row of running totals per order date from several."""
    return parts.groupBy("order_date").agg(
        F.sum("lines").alias("lines"),
        F.sum("cents").alias("cents"),
        F.sum("priced").alias("priced"),
        F.sum("endless").alias("endless"),
    )


def start_daily_profit(
    silver_lines: DataFrame, out_path: str, checkpoint: str, slack_hours: int = 1
) -> StreamingQuery:
    """Close each order date's on-time profit once the landing clock passes its allowance.

    Each micro-batch is handled as a batch job: late lines go to ``late``; on-time
    lines are summed per order date (partial sums before the shuffle, so a date
    holding many lines costs one row per task) and added to the open dates kept
    by the previous micro-batch; the landing clock becomes the latest
    ``ingested_at`` seen; dates whose close (00:00 UTC of order date + allowance,
    plus ``slack_hours``) is before the clock are written to ``days`` and leave
    the open set. Every output of micro-batch N is a function of micro-batch N
    and the state written by N-1 and goes to its own ``batch_id=N`` folder with an
    overwrite, so a replayed micro-batch rewrites the same rows.
    """
    dated = silver_lines.where(F.col("order_date").isNotNull()).select(
        "row_id", "order_id", "order_date", "ingested_at", "profit_rounded"
    )
    slack = slack_hours * 3_600_000_000

    def part(name: str, batch_id: int) -> str:
        return f"{out_path}/{name}/batch_id={batch_id}"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            with_audit(batch.where(~on_time())).write.mode("overwrite").parquet(part("late", batch_id))
            newest = batch.agg(F.max("ingested_at")).collect()[0][0]
            marks = [newest]
            previous_days = spark.createDataFrame([], _OPEN_DAYS_SCHEMA)
            if batch_id > 0:
                marks += [r.clock for r in spark.read.schema(_CLOCK_SCHEMA).parquet(part("clock", batch_id - 1)).collect()]
                previous_days = spark.read.schema(_OPEN_DAYS_SCHEMA).parquet(part("open", batch_id - 1))
            marks = [m for m in marks if m is not None]
            clock = max(marks) if marks else None
            merged = _merged_days(previous_days.unionByName(_day_totals(batch.where(on_time()))))
            close = utc_midnight_micros(F.date_add("order_date", ALLOWANCE_DAYS)) + F.lit(slack)
            closed = F.lit(False) if clock is None else close < F.unix_micros(F.lit(clock).cast("timestamp"))
            merged = merged.withColumn("_closed", closed).persist()
            merged.where("_closed").drop("_closed").write.mode("overwrite").parquet(part("days", batch_id))
            merged.where("NOT _closed").drop("_closed").write.mode("overwrite").parquet(part("open", batch_id))
            spark.createDataFrame([(clock,)], _CLOCK_SCHEMA).write.mode("overwrite").parquet(part("clock", batch_id))
            merged.unpersist()
        finally:
            batch.unpersist()

    return (
        dated.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName("daily_profit")
        .trigger(availableNow=True)
        .start()
    )


def daily_profit_result(spark: SparkSession, out_path: str, input_ended: bool = True) -> DataFrame:
    """One row per date with its total and late-line count; dates with only late lines have 0 lines.

    Once the input has ended, days that are still open count with the lines
    landed so far. A day that lines reached again after its close, because files
    landed out of order, is added up from its parts.
    """
    days = spark.read.schema(_OPEN_DAYS_SCHEMA).parquet(f"{out_path}/days").drop("batch_id")
    if input_ended:
        last = spark.read.parquet(f"{out_path}/clock").agg(F.max("batch_id")).first()[0]
        days = days.unionByName(spark.read.schema(_OPEN_DAYS_SCHEMA).parquet(f"{out_path}/open/batch_id={last}"))
    days = _merged_days(days)
    total = (
        F.when(F.col("endless").isNotNull(), F.col("endless"))
        .when(F.col("priced") > 0, F.col("cents") / F.lit(100.0))
        .otherwise(F.lit(None).cast("double"))
    )
    late = spark.read.parquet(f"{out_path}/late").groupBy("order_date").agg(F.count(F.lit(1)).alias("late_lines"))
    return days.select("order_date", "lines", total.alias("total_profit")).join(late, "order_date", "full_outer").select(
        "order_date",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        "total_profit",
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("long").alias("late_lines"),
    )


# --- deduplication by row_id ---------------------------------------------------------------


def start_dedupe(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write one row per ``row_id``: its earliest-landed copy, the first time the key is seen.

    Each micro-batch is reduced to the earliest copy of every key, and keys that
    earlier micro-batches have written are dropped, however long ago that was.
    The written lines themselves are the memory of seen keys: only their
    ``row_id`` column is read, and only files whose ids overlap the micro-batch's.
    Each micro-batch writes its own partition with an overwrite, so replaying it
    after a stop rewrites the same rows instead of adding them.
    """
    row = F.struct(*ORDER_LINE_COLUMNS)
    landed = F.struct(F.col("ingested_at").isNull(), "ingested_at")

    def publish(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("row_id").agg(F.min_by(row, landed).alias("first")).select("first.*").persist()
        new = first
        if batch_id > 0:
            lowest, highest = first.agg(F.min("row_id"), F.max("row_id")).first()
            written = batch.sparkSession.read.schema(f"{ORDER_LINE_SCHEMA}, batch_id long").parquet(path)
            overlap = F.col("row_id").isNull() | F.col("row_id").between(lowest, highest)
            seen = written.where((F.col("batch_id") < batch_id) & overlap).select(F.col("row_id").alias("seen_id"))
            new = first.join(seen, F.col("row_id").eqNullSafe(F.col("seen_id")), "left_anti")
        new.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        first.unpersist()

    return (
        lines.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName("dedupe_orders")
        .trigger(availableNow=True)
        .start()
    )


def dedupe_result(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated lines written so far, without the micro-batch column."""
    return spark.read.parquet(path).drop("batch_id")


# --- feed ingest ---------------------------------------------------------------------------


def start_feed_ingest(files: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Parse landed feed files: fitting records to ``records``, problems to ``quarantine``.

    Each micro-batch is parsed once (lines and documents are kept in memory for
    the two outputs), and both outputs go to the micro-batch's own
    ``batch_id=N`` folder with an overwrite, so a replayed micro-batch rewrites
    the same rows. The file source's log makes sure each file is read in
    exactly one micro-batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = order_feed.jsonl_records(batch).persist()
        docs = order_feed.json_files(batch).persist()
        try:
            elements = order_feed.array_elements(docs)
            records = order_feed.typed_records(lines, elements)
            problems = order_feed.problems_of(lines, docs, elements)
            with_audit(records).write.mode("overwrite").parquet(f"{out_path}/records/batch_id={batch_id}")
            with_audit(problems).write.mode("overwrite").parquet(f"{out_path}/quarantine/batch_id={batch_id}")
        finally:
            lines.unpersist()
            docs.unpersist()

    return (
        files.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName("feed_ingest")
        .trigger(availableNow=True)
        .start()
    )


def feed_records(spark: SparkSession, out_path: str, with_audit_columns: bool = False) -> DataFrame:
    """Every fitting record ingested so far."""
    df = spark.read.parquet(f"{out_path}/records").drop("batch_id")
    return df if with_audit_columns else df.drop("inserted_at", "updated_at")


def feed_problems(spark: SparkSession, out_path: str) -> DataFrame:
    """Every quarantined file or record so far."""
    return spark.read.parquet(f"{out_path}/quarantine").drop("batch_id", "inserted_at", "updated_at")
