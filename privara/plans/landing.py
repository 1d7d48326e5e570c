"""Landing-file jobs: audit, read, ingest with quarantine, anonymize and merge.

Inputs are the raw delivered lines (``landing_lines``). Ingest is restart
safe: it records which file names were loaded and skips them on a rerun, so
a file delivered twice, or a rerun after a stop, loads nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.operators import keys as K
from privara.operators.anonymize import anonymize
from privara.operators.history import latest_per_key
from privara.operators.linkage import assign_owners
from privara.operators.protection import PSEUDONYM, protect_rows, pseudonymize, split_protectable
from privara.plans.customers import new_store, protect_customer_store, protect_table
from privara.plans.inputs import resolve_secret, table
from privara.plans.requests import erasure_requests
from privara.session import new_run_dir, new_table_name, spread
from privara.sources import landing as L
from privara.sources.stores import Store, as_store, discard
from privara.sources.tables import rewrite_table_in_place, write_table_replace
from privara.sources.typed import load_typed


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "landing_lines"))


def _finished(spark: SparkSession, loaded: DataFrame, log_path: str) -> DataFrame:
    loads = F.broadcast(spark.read.parquet(f"{log_path}/loads"))  # one short row for each load
    return loaded.join(loads, "load", "left_semi").drop("load")


def ingested(spark: SparkSession, path: str, log_path: str) -> DataFrame:
    """The raw customer table that :func:`ingest_lines` keeps at ``path``, without stopped loads."""
    parsed = spark.read.schema(f"{L.PARSED_SCHEMA}, load string").parquet(path)
    return L.loaded_rows(_finished(spark, parsed.where("not malformed"), log_path))


def quarantined(spark: SparkSession, path: str, log_path: str) -> DataFrame:
    """The malformed lines that :func:`ingest_lines` keeps at ``path``, without those of stopped loads."""
    parsed = spark.read.schema(f"{L.PARSED_SCHEMA}, load string").parquet(path)
    return L.quarantined_lines(_finished(spark, parsed.where("malformed"), log_path))


def _finish(spark: SparkSession, load: str, log_path: str) -> None:
    # One row in one file: it is there in full or not at all.
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{log_path}/loads")


def ingest_lines(spark: SparkSession, lines: DataFrame, path: str, log_path: str) -> None:
    """Load not-yet-loaded files from ``lines`` into ``path``: customer rows, and malformed lines apart from them.

    Lines are parsed once and written as they are parsed. Every load writes them
    and its list of files to folders of its own. They count from the moment its
    log entry exists, which is written last. So a load that was stopped anywhere
    is repeated in full, and nothing of it is read twice. Read the results with
    :func:`ingested` and :func:`quarantined`.
    """
    load = f"load-{uuid.uuid4().hex[:12]}"
    todo = lines
    if K.path_exists(spark, f"{log_path}/loads"):
        done = _finished(spark, spark.read.parquet(f"{log_path}/files"), log_path).select("file_name")
        todo = lines.join(done.distinct(), "file_name", "left_anti")
    L.write_parsed(L.parse_first_deliveries(todo), f"{path}/load={load}")
    firsts = L.first_deliveries(L.header_info(todo)).select("file_name", "arrived_at")
    firsts.withColumn("loaded_at", F.current_timestamp()).write.parquet(f"{log_path}/files/load={load}")
    _finish(spark, load, log_path)


def landing_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's layout: delimiter, columns, BOM, CRLF, missing or reordered columns."""
    return L.header_audit(_lines(spark, tables_dir))


def ingest_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines read, rows loaded, lines quarantined and subjects seen."""
    return L.delivery_stats(_lines(spark, tables_dir))


def landing_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded delivery and reason: how many lines ingest quarantines, for follow-up with senders.

    Covers the deliveries ingest loads (the first of each file name). Reasons:
    blank_line, comment_line, broken_quotes, field_count, bad_value:<column>.
    """
    parsed = L.parse_first_deliveries(_lines(spark, tables_dir))
    bad = parsed.where(F.col("reason").isNotNull())
    return bad.groupBy("file_name", "arrived_at", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def read_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landing files in one pass, fields as exact text bound by header name, with file name."""
    lines = _lines(spark, tables_dir)
    return L.read_directory(lines, header_names(lines))


def header_names(lines: DataFrame) -> list[str]:
    """The union of (upper-cased) header names over all deliveries, usual columns first.

    Only the distinct header names reach the driver: metadata, not data.
    """
    names = {
        r[0]
        for r in L.header_info(lines).select(F.explode("columns")).distinct().collect()
        if r[0] is not None and r[0] != ""
    }
    known = list(L.LANDING_COLUMNS)
    return known + sorted(names - set(known))


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw customer table loaded from every landing file, each file name once."""
    base = new_run_dir(spark, "ingest_landing_files")
    raw, log = f"{base}/raw_customers", f"{base}/ingest_log"
    ingest_lines(spark, _lines(spark, tables_dir), raw, log)
    return ingested(spark, raw, log)


def anonymize_customer_files(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Every landing file loaded and written with fake names, emails, national IDs and phones."""
    lines = _lines(spark, tables_dir)
    base = new_run_dir(spark, "anonymize_customer_files")
    parsed = anonymize(L.parse_first_deliveries(lines), resolve_secret(spark, secret))
    L.write_parsed(parsed, f"{base}/anonymized_customers", keep_text=False)
    return L.loaded_rows(spark.read.schema(L.PARSED_SCHEMA).parquet(f"{base}/anonymized_customers"))


def merge_landing_into_protected(
    spark: SparkSession, protected: DataFrame, lines: DataFrame, key_path: str | Store, output: str | Store,
    quarantine: str | Store,
) -> None:
    """Write the protected table merged with landed rows by ID, latest version winning, to ``output``.

    Landing rows take ``UPDATED_AT`` = arrival and ``source_file`` = file name.
    Ties prefer the landing row, then the greater line number, then the greater
    file name. A landing row already merged by an earlier run (same ID, time
    and file) is skipped, so merging twice gives the same bytes. Only winning
    landing rows are encrypted, after their subjects' keys are stored. The
    winners are computed once and kept (in memory only, never written in clear)
    for the key issue, the hot-subject count and the final write. Landing rows
    whose subject's stored key is unusable go to ``quarantine``, with the
    pseudonym in place of the email.
    """
    cols = protected.columns
    parsed = L.parse_first_deliveries(lines)
    landed = (
        parsed.where(F.col("reason").isNull() & F.col("ID").isNotNull())
        .withColumnRenamed("file_name", "source_file")
        .withColumn("UPDATED_AT", F.col("arrived_at"))
        .withColumn("REMARKS", F.lit(None).cast("string"))
    )
    # One winner per subject first: else, once it is merged, the next best version would come in its place.
    landed = latest_per_key(landed, "ID", ["UPDATED_AT", "line_no", "source_file"])
    landed = landed.join(
        protected.select("ID", "UPDATED_AT", "source_file"), ["ID", "UPDATED_AT", "source_file"], "left_anti"
    )
    landed, refused = split_protectable(landed.drop("reason", "line"), K.read_key_table(spark, key_path))
    as_store(quarantine).write(pseudonymize(refused, "EMAIL").drop("EMAIL"))
    email_meta = protected.schema["EMAIL"].metadata
    side_a = protected.select(
        *[F.col(c) for c in cols if c != "EMAIL"],
        F.col("EMAIL").alias("_cipher"),
        F.lit(None).cast("string").alias("_clear"),
        F.lit(0).alias("_landing"),
        F.lit(None).cast("int").alias("_line_no"),
    )
    side_b = landed.select(
        *[F.col(c) for c in cols if c not in ("EMAIL", PSEUDONYM)],
        F.lit(None).cast("string").alias(PSEUDONYM),
        F.lit(None).cast("binary").alias("_cipher"),
        F.col("EMAIL").alias("_clear"),
        F.lit(1).alias("_landing"),
        F.col("line_no").alias("_line_no"),
    )
    both = side_a.unionByName(side_b)
    winners = latest_per_key(both, "ID", ["UPDATED_AT", "_landing", "_line_no", "source_file"]).persist(StorageLevel.MEMORY_ONLY)
    try:
        new_rows = winners.where(F.col("_landing") == 1)
        K.issue_keys(spark, new_rows, key_path)
        keys = K.read_key_table(spark, key_path)
        fresh = protect_rows(
            new_rows.select(*[c for c in cols if c not in ("EMAIL", PSEUDONYM)], F.col("_clear").alias("EMAIL")),
            keys,
            ["EMAIL"],
            hot_values=[],  # one winner per subject: no subject can be hot
        )
        kept = winners.where(F.col("_landing") == 0).select(
            *[F.col("_cipher").alias("EMAIL", metadata=email_meta) if c == "EMAIL" else F.col(c) for c in cols]
        )
        as_store(output).write(kept.unionByName(fresh.select(*cols)))
    finally:
        winners.unpersist()


def upsert_protected_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly landed customers merged into the protected table by ID (latest wins), stored and read back."""
    store = protect_customer_store(spark, tables_dir, "upsert_protected_customers")
    out = new_store(spark, "upsert_protected_customers", "protected_customers_merged", base=store.base,
                    keys=store.keys)
    merge_landing_into_protected(spark, store.read_protected(spark), _lines(spark, tables_dir), store.keys, out.protected,
                                 out.quarantine)
    return out.read_protected(spark)


def rebuild_protected_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The protected customer table built anew from the landing files, without the subjects who asked for erasure.

    Keys of erased subjects are not taken over and they get no new ones. Their rows
    are listed by position with the requests; no clear email is written anywhere.
    """
    store = new_store(spark, "rebuild_protected_from_files", "protected_customers")
    erased = erasure_requests(table(spark, tables_dir, "subject_requests"))
    K.seed_key_table(K.erase_keys(table(spark, tables_dir, "key_store"), erased), store.keys)
    parsed = L.parse_first_deliveries(_lines(spark, tables_dir))
    L.quarantined_lines(parsed, keep_text=False).write.parquet(f"{store.base}/malformed_lines")
    rows = L.loaded_rows(parsed)
    set_aside = rows.select("ID", "source_file", "line_no").join(erased, "ID")
    set_aside.write.parquet(f"{store.base}/set_aside")
    remaining = rows.join(erased.select("ID").distinct(), "ID", "left_anti").select(rows.columns)
    protect_table(spark, remaining, store.keys, store.protected, store.quarantine)
    return store.read_protected(spark)


def purge_lines(spark: SparkSession, name: str, requests: DataFrame, location: str | None = None) -> str:
    """Remove the lines about erased subjects from the catalog table ``name`` of landing lines.

    The remaining lines are written in full before they take the table's name, so a
    run that fails loses none. The version before still holds the removed lines: it
    stays under the returned name until its owner deletes it.
    """
    erased = erasure_requests(requests)
    keys = ["file_name", "arrived_at", "line_no"]
    return rewrite_table_in_place(spark, name, lambda lines: lines.join(L.lines_about(lines, erased), keys, "left_anti").select(lines.columns), location)


def purge_erased_from_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored landing lines after those about erased subjects are gone from storage, re-deliveries included."""
    base, name = new_run_dir(spark, "purge_erased_from_landing_files"), new_table_name("landing_lines")
    write_table_replace(table(spark, tables_dir, "landing_lines"), name, f"{base}/received")
    before = purge_lines(spark, name, table(spark, tables_dir, "subject_requests"), f"{base}/purged")
    discard(spark, Store(f"{base}/received", before))
    return spark.table(name)


def assign_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows without an ID, with the subject that they belong to by their email, national ID or phone."""
    people = table(spark, tables_dir, "person_records")
    columns = ["ID", "EMAIL", "TCNUMBER", "TELNR"]
    landed, _ = L.ingest(_lines(spark, tables_dir))
    return assign_owners(people.where("ID is null").drop("ID"), people.select(columns).unionByName(landed.select(columns)))


def infer_folder_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landing files loaded as one typed table; per column its inferred type, the files that have it and its values."""
    lines, base = _lines(spark, tables_dir), new_run_dir(spark, "infer_folder_schema")
    types = load_typed(lines, Store(f"{base}/customers"), Store(f"{base}/quarantine"))
    rows = [(name, kind, n) for name, (kind, n) in types.items()]
    found = spark.createDataFrame(rows, "column_name string, data_type string, n_values bigint")
    files = L.header_info(lines).select(F.explode(F.array_distinct("columns")).alias("column_name")).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_files"))
    return files.join(F.broadcast(found), "column_name").select("column_name", "data_type", "n_files", "n_values")
