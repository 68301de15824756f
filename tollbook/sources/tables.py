"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis

from tollbook.sources.storage import escape_glob

RECORD_SCHEMA = (
    "ts double, header_size bigint, client_ip string, response_code string, response_size bigint, "
    "http_method string, url string, user_name string, destination_ip string, response_type string"
)

SCHEMAS = {
    "log_lines": "line_id bigint, proxy string, received_at timestamp, line string",
    "log_files": "file_path string, delivered_at timestamp, file_bytes binary",
    "log_entries": RECORD_SCHEMA,
    "analysis_requests": "request_id bigint, input_paths array<string>, operations array<string>",
    "client_labels": "client_ip string, reviewed_at timestamp, automated boolean",
    "client_networks": "network_id bigint, cidr string, site string",
    "domain_rules": "rule_id bigint, domain_name string, category string, blocked boolean",
}

# Micro-batch size limit when processing a backlog, in bytes of Parquet per cluster core.
BATCH_BYTES_PER_CORE = 256 * 2**20
# By default, Spark ignores new files whose modification time is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def source_file() -> Column:
    """Return the source file's path, size and modification time for each row from :func:`read_table`."""
    modified_at = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_at)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
