"""Sample the log by client, keeping either all or none of each client's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tollbook.functions.aggregates import traffic_totals
from tollbook.sources.storage import escape_glob
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import resolve_output_folder


def sample_clients(records: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all records for approximately ``fraction`` of the clients, without a shuffle.

    Sampling uses a hash of the client IP, so it is deterministic across runs and tables, and a
    smaller sample is a subset of any larger one with the same seed.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "client_ip"), 11) / 2**53
    return records.filter(normalized_hash < fraction)


def sample_whole_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write all records for a deterministic sample of clients (10% by default) and return per-client totals.

    The sample is written to ``output_dir`` as a ``log_entries`` table that other jobs can read. If the table
    already exists, the job fails instead of overwriting it.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'client_sample')}/log_entries.parquet"
    sample = sample_clients(read_table(spark, data_dir, "log_entries"), fraction)
    sample.write.parquet(path)
    stored_sample = spark.read.schema(sample.schema).parquet(escape_glob(path))
    return stored_sample.groupBy("client_ip").agg(*traffic_totals())
