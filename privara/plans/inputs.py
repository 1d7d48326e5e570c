"""Access to the input tables of the jobs and to their run parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SECRET_CONF = "spark.privara.secret"
SECRET_ENV = "PRIVARA_SECRET"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def resolve_secret(spark: SparkSession, secret: str | None, purpose: str | None = None) -> str:
    """The secret for keyed pseudonyms and fakes: the argument, else session conf, else env.

    Data for a ``purpose`` of its own has its own settings, ``spark.privara.secret.report``
    and ``PRIVARA_SECRET_REPORT`` for "report", and never falls back to the common
    secret, so that its recipient cannot match it with other data. There is
    deliberately no built-in default: a secret shipped with the code would let
    anyone recompute every pseudonym.
    """
    if secret:
        return secret
    conf_name = f"{SECRET_CONF}.{purpose}" if purpose else SECRET_CONF
    env_name = f"{SECRET_ENV}_{purpose.upper()}" if purpose else SECRET_ENV
    found = spark.conf.get(conf_name, None) or os.environ.get(env_name)
    if found:
        return found
    raise ValueError(f"a secret is required: pass secret=..., set {conf_name} or {env_name}")
