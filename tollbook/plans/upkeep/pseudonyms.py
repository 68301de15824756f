"""A pseudonymised log export for external analysts that preserves the metrics but masks clients, users and pages."""

from __future__ import annotations

import hashlib
import hmac
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    left,
    lit,
    regexp_extract,
    sha2,
    unhex,
    when,
)

from tollbook.functions import fields
from tollbook.operators.parse import FIELDS, classify_lines, parse_lines
from tollbook.operators.records import with_computed_once
from tollbook.sources.exports import export_once, get_table_version
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import resolve_output_folder

_log = logging.getLogger(__name__)

# This key is public, so it is only for trial runs, whose output stays in the cluster's shared folder.
_TRIAL_KEY = "trial"
_ELEVENTH_TOKEN_PATTERN = r"\A\s*+(?:\S++\s++){10}\S"


def pseudonym(column: str, key: str) -> Column:
    """Hash values to 128 bits of hex HMAC-SHA256, prefixed with the column's initial; ``-`` is left unchanged.

    No mapping table is stored, so exports with the same key use the same pseudonyms regardless of their contents.
    Derived key material appears in the query plan: protect Spark's event logs like the key itself.
    """
    padded_key = hmac.digest(key.encode(), column.encode(), "sha256").ljust(
        hashlib.sha256().block_size, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = sha2(
        concat(
            outer_key, unhex(sha2(concat(inner_key, col(column).cast("binary")), 256))
        ),
        256,
    )
    masked_value = concat(lit(f"{column[0]}-"), left(digest, lit(32)))
    return when(col(column) != fields.MISSING_VALUE, masked_value).otherwise(
        fields.MISSING_VALUE
    )


def pseudonymise(lines: DataFrame, key: str) -> DataFrame:
    """Pseudonymise each ``line``, or set it to null if it is invalid. Requires no shuffle.

    Clients and users are replaced with pseudonyms, and URLs with their hosts. Tokens after the tenth are dropped.
    If there were any, a name may have shifted into the last two fields, so those are redacted to ``-``.
    """
    has_extra_tokens = col("line").rlike(_ELEVENTH_TOKEN_PATTERN)
    replacements = {
        "ts": regexp_extract("line", r"\S+", 0),
        "client_ip": pseudonym("client_ip", key),
        "user_name": pseudonym("user_name", key),
        "url": coalesce(fields.host(), lit(fields.MISSING_VALUE)),
        **{
            name: when(has_extra_tokens, fields.MISSING_VALUE).otherwise(col(name))
            for name in FIELDS[-2:]
        },
    }
    masked_line = concat_ws(
        " ", *(replacements.get(name, col(name)) for name in FIELDS)
    )
    return with_computed_once(
        classify_lines(lines), "line", when(isnull("reason"), masked_line)
    ).select(*lines.columns)


def pseudonymised_log_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = _TRIAL_KEY,
) -> DataFrame:
    """Export ``log_lines`` as pseudonymised gzip logs without URL paths, and return the exported records.

    Exporting to an ``output_dir`` requires a secret ``key``. The export summary records how many lines were dropped.
    """
    if output_dir and key in ("", _TRIAL_KEY):
        raise ValueError("An export needs a secret key of your own.")
    lines = read_table(spark, data_dir, "log_lines")
    exported = pseudonymise(lines.select("line_id", "line"), key).dropna()

    def write_export(folder: str) -> dict:
        exported.select("line").write.text(f"{folder}/logs", compression="gzip")
        return {
            "lines_left_out": classify_lines(lines.select("line"))
            .agg(count("reason"))
            .first()[0]
        }

    source_version = hmac.new(
        key.encode(), get_table_version(lines).encode(), "sha256"
    ).hexdigest()
    folder, summary = export_once(
        spark,
        resolve_output_folder(spark, output_dir, "pseudonymised"),
        source_version,
        write_export,
    )
    _log.info(
        "Exported the log to %s, without %d malformed lines.",
        folder,
        summary["lines_left_out"],
    )
    return parse_lines(exported).drop("line")
