"""Structured Streaming jobs over a folder where report files land.

A landing folder receives one Parquet file of report lines
(``delivery_id``, ``line_no``, ``line``) per delivery, in arrival order.
Each job reads the folder with the file stream source and handles every
micro-batch in ``foreachBatch`` with the same batch operators as the
batch jobs; per-batch outputs and durable state go through a
:class:`~syncframe.streaming.ledger.BatchLedger`, so each file takes
effect exactly once, also across restarts. Delivery attributes (arrival
time, report date, series) come from the delivery table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..operators.clean import KEY
from ..operators.update import latest_per_key, update_matched
from ..plans.history import key_states
from ..plans.reports import RECORD_ORDER, ReportSet
from ..plans.sync import ASSIGNED
from .ledger import BatchLedger

# Size of the files that one batch takes at most, if more than one wait.
BATCH_BYTES = 1 << 29

LINES_SCHEMA = "delivery_id bigint, line_no bigint, line string"
EVENT_SCHEMA = (
    "delivery_id bigint, delivered_at timestamp, cod_contrato string, ano_contrato bigint, "
    "first_seen boolean, old_cod_situ string, new_cod_situ string"
)
DAY_SCHEMA = "day date, deliveries bigint, refused bigint, records bigint, clean bigint, rejected bigint"
PROCESSED_SCHEMA = "batch bigint, delivered_at timestamp, delivery_id bigint"
ASSIGNED_SCHEMA = (
    "batch bigint, cod_contrato string, ano_contrato bigint, inicio_vigencia date, cod_situ string, "
    "report_date date, delivered_at timestamp, delivery_id bigint, line_no bigint"
)
REFUSED_SCHEMA = (
    "delivery_id bigint, file_name string, missing_columns array<string>, "
    "duplicate_columns array<string>, long_records bigint"
)


def run_landing_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    handle: Callable[[DataFrame, int, BatchLedger], None],
    max_files_per_trigger: int | None = None,
) -> BatchLedger:
    """Process every file in ``landing`` not yet processed, then stop.

    ``handle(lines, batch_id, ledger)`` does the batch's work and commits it.
    A batch takes the files that wait, up to ``BATCH_BYTES`` of them or
    ``max_files_per_trigger``, so a backlog of many files costs few batches.
    The stream's checkpoint lives under ``root`` next to the ledger.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    ledger = BatchLedger(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(lines, batch_id, ledger)
        finally:
            lines.unpersist()

    query = (
        spark.readStream.schema(LINES_SCHEMA)
        .option(*limit)
        .option("maxFileAge", "36500d")  # files that arrive late carry old modification times
        .parquet(landing)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ledger


def batch_reports(lines: DataFrame, deliveries: DataFrame) -> ReportSet:
    """Report stages for the deliveries present in one micro-batch."""
    present = lines.select("delivery_id").distinct()
    return ReportSet(lines, deliveries.join(present, "delivery_id", "left_semi"))


def status_change_stream(
    spark: SparkSession, landing: str, deliveries: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit an event whenever a key's reported status differs from the last one seen.

    Durable state is the last status of every key. A batch reduces each
    accepted delivery to one state per key (a map-side aggregate), puts a key's
    states in arrival order behind its last one and emits those that differ
    from the one before. Events and the new last statuses are committed
    together, so each event is emitted exactly once. Refused deliveries are
    ignored. Returns all events.
    """
    arrival = ("delivered_at", "delivery_id")

    def handle(lines: DataFrame, batch_id: int, ledger: BatchLedger) -> None:
        previous = ledger.latest_before(batch_id)
        token = ledger.new_token(batch_id)
        reports = batch_reports(lines, deliveries)
        states = key_states(reports.clean).select(*KEY, *arrival, "cod_situ", F.lit(True).alias("new"))
        if previous:
            states = states.unionByName(ledger.read("last", previous).withColumn("new", F.lit(False)))
        of_key = Window.partitionBy(*KEY).orderBy("new", *arrival)
        followed = states.select(
            "*", F.lag(F.struct("cod_situ")).over(of_key).alias("before"), F.lead("new").over(of_key).isNull().alias("last")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        changed = F.col("before").isNull() | ~F.col("before.cod_situ").eqNullSafe(F.col("cod_situ"))
        events = followed.where(F.col("new") & changed).select(
            "delivery_id",
            "delivered_at",
            *KEY,
            F.col("before").isNull().alias("first_seen"),
            F.col("before.cod_situ").alias("old_cod_situ"),
            F.col("cod_situ").alias("new_cod_situ"),
        )
        events.write.parquet(ledger.path("events", token))
        followed.where("last").select(*KEY, *arrival, "cod_situ").write.parquet(ledger.path("last", token))
        ledger.commit(token)
        followed.unpersist()
        reports.release()

    return run_landing_stream(spark, landing, root, handle, max_files_per_trigger).read_all("events", EVENT_SCHEMA)


def delivery_counts(reports: ReportSet) -> DataFrame:
    """Per delivery of a batch: arrival day, refused flag and record counts."""
    info = reports.deliveries_info
    return info.select(
        utc_day(F.col("delivered_at")).alias("day"),
        F.lit(1).cast("bigint").alias("deliveries"),
        F.when(F.col("accepted"), 0).otherwise(1).cast("bigint").alias("refused"),
        F.col("records"),
        F.when(F.col("accepted"), F.col("clean")).otherwise(0).cast("bigint").alias("clean"),
        F.when(F.col("accepted"), F.col("records") - F.col("clean")).otherwise(0).cast("bigint").alias("rejected"),
    )


def arrival_monitor_stream(
    spark: SparkSession, landing: str, deliveries: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per arrival day (UTC): files, refused files, records, clean and rejected records.

    Each batch's per-file counts are added to the stored day totals, so a
    file counts once however many files a batch holds.
    """
    measures = ("deliveries", "refused", "records", "clean", "rejected")

    def handle(lines: DataFrame, batch_id: int, ledger: BatchLedger) -> None:
        previous = ledger.latest_before(batch_id)
        counts = delivery_counts(batch_reports(lines, deliveries))
        if previous:
            counts = counts.unionByName(ledger.read("days", previous))
        days = counts.groupBy("day").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        token = ledger.new_token(batch_id)
        days.write.parquet(ledger.path("days", token))
        ledger.commit(token)

    ledger = run_landing_stream(spark, landing, root, handle, max_files_per_trigger)
    latest = ledger.latest()
    if latest is None:
        return spark.createDataFrame([], DAY_SCHEMA)
    return ledger.read("days", latest)


def report_folder_stream(
    spark: SparkSession, landing: str, deliveries: DataFrame, registry: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the registry synced as report files land; returns the latest published registry.

    Durable state is the winning record per key so far; each batch merges
    its own winners by report order, so late files never override newer
    reports and resent files change nothing. Every file publishes what it
    assigns, so the registry can be read as it was after any file
    (:func:`registry_after`), and the whole registry is republished after every
    batch. Refused files are listed.
    """
    values = ("inicio_vigencia", "cod_situ")

    def handle(lines: DataFrame, batch_id: int, ledger: BatchLedger) -> None:
        previous = ledger.latest_before(batch_id)
        reports = batch_reports(lines, deliveries)
        token = ledger.new_token(batch_id)
        of_file = latest_per_key(reports.clean, (*KEY, "delivery_id"), ("line_no",), (*values, "report_date", "delivered_at"))
        of_file.select(F.lit(batch_id).cast("bigint").alias("batch"), *KEY, *values, *RECORD_ORDER).write.parquet(ledger.path("assigned", token))
        processed = reports.deliveries_info.select(F.lit(batch_id).cast("bigint").alias("batch"), "delivered_at", "delivery_id")
        processed.write.parquet(ledger.path("processed", token))
        candidates = ledger.read("assigned", token).drop("batch")
        if previous:
            candidates = candidates.unionByName(ledger.read("winners", previous))
        winners = latest_per_key(candidates, KEY, RECORD_ORDER, values)
        refused = reports.deliveries_info.where(~F.col("accepted")).select(
            "delivery_id", "file_name", "missing_columns", "duplicate_columns", "long_records"
        )
        winners.write.parquet(ledger.path("winners", token))
        refused.write.parquet(ledger.path("refused", token))
        synced = update_matched(registry, ledger.read("winners", token), KEY, ASSIGNED).drop("_matched")
        synced.write.parquet(ledger.path("registry", token))
        ledger.commit(token)
        reports.release()

    ledger = run_landing_stream(spark, landing, root, handle, max_files_per_trigger)
    latest = ledger.latest()
    if latest is None:
        return registry
    return ledger.read("registry", latest)


def registry_after(spark: SparkSession, registry: DataFrame, root: str, delivery_id: int) -> DataFrame:
    """The registry as the folder stream at ``root`` left it after the file of one delivery.

    Files count in the order in which they were processed: by batch, then by arrival.
    """
    ledger = BatchLedger(spark, root)
    place = F.struct("batch", "delivered_at", "delivery_id")
    until = ledger.read_all("processed", PROCESSED_SCHEMA).where(F.col("delivery_id") == delivery_id).agg(F.max(place).alias("until"))
    if until.first()["until"] is None:
        raise FileNotFoundError(f"the file of delivery {delivery_id} is not processed yet")
    assigned = ledger.read_all("assigned", ASSIGNED_SCHEMA).join(F.broadcast(until), place <= F.col("until"))
    return update_matched(registry, latest_per_key(assigned, KEY, RECORD_ORDER, ASSIGNED), KEY, ASSIGNED).drop("_matched")


def refused_files(spark: SparkSession, root: str) -> DataFrame:
    """Files the folder stream set aside, over every processed batch."""
    return BatchLedger(spark, root).read_all("refused", REFUSED_SCHEMA)
