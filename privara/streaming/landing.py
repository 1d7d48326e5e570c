"""Continuous landing ingest: parse, protect or anonymize files as they arrive.

The watched folder receives landing deliveries as Parquet files of raw lines
(``file_name``, ``arrived_at``, ``line_no``, ``line``); each file holds whole
deliveries. Each micro-batch is parsed exactly like the batch ingest. File
names already loaded by an earlier batch are skipped (a re-delivered file adds
nothing); the check reads only the load logs of earlier batches, so a replayed
batch does not mistake its own first attempt for an earlier load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from privara.operators import keys as K
from privara.operators.anonymize import anonymize
from privara.operators.protection import protect_rows, pseudonymize, split_protectable
from privara.sources import landing as L
from privara.sources.csv_folder import number_lines, read_files


def landing_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivered landing lines arriving in ``folder``.

    By default each micro-batch takes every file that has arrived; pass
    ``max_files_per_trigger`` to bound the batch size instead.
    """
    reader = spark.readStream.schema(L.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not K.path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs under ``path`` as one table (without the batch column)."""
    return spark.read.parquet(path).drop("batch_id")


def _new_files(spark: SparkSession, lines: DataFrame, log_path: str, batch_id: int) -> DataFrame:
    done = _earlier(spark, log_path, batch_id)
    if done is None:
        return lines
    return lines.join(done.select("file_name").distinct(), "file_name", "left_anti")


def landing_batch_writer(
    output_path: str,
    quarantine_path: str,
    log_path: str,
    finish: Callable[[SparkSession, DataFrame, int], DataFrame] | None = None,
    keep_text: bool = True,
    lines_of: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: ingest new files of the batch, optionally ``finish`` the rows, write.

    Writes (quarantine, rows, load log) each go to the batch's own folder with
    overwrite, so replaying a batch after a failure leaves one copy. ``lines_of``
    turns a batch that does not hold landing lines yet into such lines. Clear rows
    are kept in memory only; what doesn't fit is read again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = (lines_of(batch) if lines_of else batch).persist(StorageLevel.MEMORY_ONLY)
        try:
            todo = _new_files(spark, batch, log_path, batch_id)
            parsed = L.parse_first_deliveries(todo).persist(StorageLevel.MEMORY_ONLY)
            L.quarantined_lines(parsed, keep_text).write.mode("overwrite").parquet(_batch_dir(quarantine_path, batch_id))
            loaded = L.loaded_rows(parsed)
            rows = finish(spark, loaded, batch_id) if finish else loaded
            rows.write.mode("overwrite").parquet(_batch_dir(output_path, batch_id))
            parsed.unpersist()
            firsts = L.first_deliveries(L.header_info(todo)).select("file_name", "arrived_at")
            firsts.write.mode("overwrite").parquet(_batch_dir(log_path, batch_id))
        finally:
            batch.unpersist()

    return write


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_ingest(stream: DataFrame, output_path: str, quarantine_path: str, log_path: str, checkpoint: str,
                 available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Load arriving landing files into the raw customer table, quarantining malformed lines."""
    return _start(stream, landing_batch_writer(output_path, quarantine_path, log_path), checkpoint, available_now, name)


def start_folder_ingest(spark: SparkSession, folder: str, output_path: str, quarantine_path: str, log_path: str,
                        checkpoint: str, by_delivery: bool = True, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """As :func:`start_ingest`, from a folder of CSV files itself."""
    stream = read_files(spark, folder, by_delivery, stream=True, max_files_per_trigger=max_files_per_trigger)
    fn = landing_batch_writer(output_path, quarantine_path, log_path, lines_of=number_lines)
    return _start(stream, fn, checkpoint, available_now, None)


def start_protect(stream: DataFrame, output_path: str, quarantine_path: str, log_path: str, key_path: str,
                  checkpoint: str, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Parse, pseudonymize, key and encrypt arriving files; clear email is never written.

    Keys for new subjects are appended to the shared key table before the batch
    is encrypted; a subject met again in a later batch reuses its stored key.
    Rows with a NULL ID (or an unusable stored key) go to the quarantine folder.
    """

    def finish(spark: SparkSession, loaded: DataFrame, batch_id: int) -> DataFrame:
        stored = K.keys_for_subjects(K.read_key_table(spark, key_path), loaded)
        protectable, refused = split_protectable(loaded, stored)
        # Refused rows keep the email only as its pseudonym: clear email is never written.
        refused = pseudonymize(refused, "EMAIL").drop("EMAIL")
        refused.write.mode("overwrite").parquet(_batch_dir(quarantine_path + "_rows", batch_id))
        K.issue_keys(spark, protectable, key_path, small_batch=True)
        # Only this batch's subjects' keys take part in the join.
        keys = K.keys_for_subjects(K.read_key_table(spark, key_path), loaded)
        return protect_rows(loaded, keys, ["EMAIL"])

    fn = landing_batch_writer(output_path, quarantine_path, log_path, finish, keep_text=False)
    return _start(stream, fn, checkpoint, available_now, name)


def start_anonymize(stream: DataFrame, output_path: str, quarantine_path: str, log_path: str, secret: str,
                    checkpoint: str, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Parse arriving files and write them with consistent fakes in place of personal values."""

    def finish(spark: SparkSession, loaded: DataFrame, batch_id: int) -> DataFrame:
        return anonymize(loaded, secret)

    fn = landing_batch_writer(output_path, quarantine_path, log_path, finish, keep_text=False)
    return _start(stream, fn, checkpoint, available_now, name)
