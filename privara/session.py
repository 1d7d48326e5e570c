"""Session helpers: a configured SparkSession and per-run scratch folders.

Jobs that must cut lineage or stage tables write under the shared folder the
cluster names in ``spark.checkpoint.dir``. A local folder is created only when
that setting is missing, which happens in tests and on a laptop.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "privara", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs assume (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from the session; only when it is unset is a local folder made and
    registered, and only when everything runs in one local process.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="privara-checkpoints-")
        _log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/privara/{label}-{uuid.uuid4().hex[:12]}"


def new_table_name(label: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def ntz_literal(ts: _dt.datetime):
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of any time zone setting."""
    from pyspark.sql import functions as F

    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def run_timestamp() -> _dt.datetime:
    """Wall-clock time of a run, as a naive UTC timestamp (stored as TIMESTAMP_NTZ)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def spread(df):
    """Round-robin ``df`` over the session's cores when it arrives in fewer partitions.

    Small inputs often come as one Parquet row group, i.e. one task, which
    leaves CPU-heavy row work (regex parsing) on a single core. Large inputs
    already have many splits and are returned unchanged, without a shuffle. For
    tables as read from storage: to count the partitions of a joined or grouped
    one, Spark would have to run it.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:
        # Sessions without RDD access (remote clients) keep the input as it is.
        return df
    return df.repartition(cores) if narrow else df
