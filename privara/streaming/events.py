"""Continuous activity-feed jobs: drop repeated deliveries, pseudonymize, store.

Repeated deliveries of an event are identical and carry the same
``ingested_at``. The output is stored by the month of that time and in its order,
so each micro-batch is compared with only the months that it contains, and there
with only the files from its own span of time. An event is kept however late or out
of order it arrives, and no state grows with the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from privara.operators.keys import path_exists
from privara.plans.contacts import STOPS
from privara.plans.events import pseudonymize_events

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ID", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of activity events arriving as Parquet files in ``folder``.

    By default each micro-batch takes every file that has arrived; pass
    ``max_files_per_trigger`` to bound the batch size instead.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All events stored under ``path`` by the jobs below."""
    return spark.read.parquet(path).drop("batch_id", "ingest_month")


def new_event_writer(output_path: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores events whose ``event_id`` earlier batches have not stored.

    Each batch has a folder of its own and overwrites it when it is replayed. Rows of
    a month are gathered before they are written, so a batch adds few files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.trunc("ingested_at", "month")
        fresh = batch.dropDuplicates(["event_id"])
        if path_exists(spark, output_path):
            at = F.col("ingested_at")
            months, first, last = batch.agg(F.collect_set(month), F.min(at), F.max(at)).first()
            # A time without a value is compared with such times only.
            same_time = (F.col("ingest_month").isin(months) & at.between(first, last)) | F.col("ingest_month").isNull() if months else F.col("ingest_month").isNull()
            stored = spark.read.parquet(output_path).where((F.col("batch_id") < batch_id) & same_time)
            fresh = fresh.join(stored.select("event_id"), "event_id", "left_anti").select(batch.columns)
        rows = finish(fresh) if finish else fresh
        rows = rows.withColumn("ingest_month", month).hint("rebalance", "ingest_month").sortWithinPartitions("ingest_month", "ingested_at")
        rows.write.mode("overwrite").partitionBy("ingest_month").parquet(f"{output_path}/batch_id={batch_id}")

    return write


def _start(events: DataFrame, writer, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    w = events.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_dedupe(events: DataFrame, output_path: str, checkpoint: str, available_now: bool = False,
                 name: str | None = None) -> StreamingQuery:
    """Keep a deduplicated copy of the feed current at ``output_path``."""
    return _start(events, new_event_writer(output_path), checkpoint, available_now, name)


def start_pseudonymize(events: DataFrame, output_path: str, checkpoint: str, secret: str,
                       available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Store the deduplicated feed with subject IDs replaced by keyed pseudonyms."""
    writer = new_event_writer(output_path, lambda rows: pseudonymize_events(rows, secret))
    return _start(events, writer, checkpoint, available_now, name)


def permitted(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Events that arrived before their subject objected or asked for restriction or erasure; those without a subject stay."""
    stops = requests.where(F.col("request_type").isin(*STOPS) & (F.col("status") != "rejected") & F.col("ID").isNotNull())
    first = stops.groupBy(F.col("ID").alias("_subject")).agg(F.min("received_at").alias("_stopped_at"))
    return events.join(first, (F.col("ID") == F.col("_subject")) & (F.col("_stopped_at") <= F.col("ingested_at")), "left_anti")


def start_permitted(events: DataFrame, output_path: str, checkpoint: str, secret: str, requests: Callable[[], DataFrame],
                    available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Pass the feed on under keyed pseudonyms, without subjects who by then had asked to stop.

    ``requests`` is called for every batch, so requests made while the stream runs
    count too. Events passed on earlier stay.
    """
    writer = new_event_writer(output_path, lambda rows: pseudonymize_events(permitted(rows, requests()), secret))
    return _start(events, writer, checkpoint, available_now, name)
