"""Atomic, write-once export directories for downstream consumers."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tollbook.sources.storage import OwnedFolder, StoragePath
from tollbook.sources.tables import source_file


def get_table_version(table: DataFrame) -> str:
    """Return a fingerprint that changes whenever a file of an input table is added, removed or rewritten."""
    files = table.select(source_file().alias("file")).distinct()
    return "{} files, {}".format(
        *files.agg(count("*"), F.hex(bit_xor(xxhash64("file")))).first()
    )


def export_once(
    spark: SparkSession,
    output_dir: str,
    source_id: str,
    write_fn: Callable[[str], dict],
) -> tuple[str, dict]:
    """Create ``output_dir/export`` with ``write_fn(path)`` unless it exists, and return its path and summary.

    ``write_fn`` writes to a staging directory that is renamed on success, so retries and reruns are idempotent.
    Its return value is saved in ``summary.json``, together with ``source_id``, which identifies the exported data.

    Raises:
        FileExistsError: if ``output_dir`` contains an export of a different source.
    """
    export_dir = f"{output_dir}/export"
    if not StoragePath(spark, export_dir).exists():
        staging_dir = OwnedFolder(spark, f"{output_dir}/drafts")
        try:
            summary = {"source": source_id, **write_fn(staging_dir.path)}
            StoragePath(spark, f"{staging_dir.path}/summary.json").write_text(
                json.dumps(summary, indent=4) + "\n"
            )
            staging_dir.move_to(export_dir)
        finally:
            staging_dir.remove()
    summary = json.loads(StoragePath(spark, f"{export_dir}/summary.json").read_text())
    if summary["source"] != source_id:
        raise FileExistsError(
            f"{export_dir} was made from other input or settings; choose a new folder."
        )
    return export_dir, summary
