"""Helpers for reading corpus tables, materializing intermediate results and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tollbook.sources.storage import escape_glob
from tollbook.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table such as ``documents`` or ``pages`` from the file or directory ``<table_name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table_name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, read it back, and clean up its shuffle files.

    Spark otherwise keeps shuffle files until they are garbage collected, so a multi-step job would
    need enough disk for all its steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deterministic_uniform(salt: str, *keys: Column | str) -> Column:
    """Hash ``salt`` and ``keys`` to a uniform value in [0, 1), so that a retried task samples the same rows."""
    return shiftrightunsigned(xxhash64(lit(salt), *keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to ``limit`` rows, selected and ordered deterministically by a hash of ``keys``."""
    sample_key = deterministic_uniform("sample", *keys)
    # Pre-filter so that each task does not contribute ``limit`` rows of its own to the final sort.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit)
