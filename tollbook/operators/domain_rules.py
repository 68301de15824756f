"""Match hosts to domain rules by longest suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lower,
    size,
    split,
    struct,
    substring_index,
)


def with_domain_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_id``, ``category`` and ``blocked`` from the rule matching each ``host``, or nulls if none matches.

    A rule matches a host that equals its lowercased domain name or is a subdomain of it. The longest
    match takes precedence, with ties broken by the smallest ``rule_id``.

    A domain with k labels can only match the host's last k labels, so there is one equi-join per distinct
    depth in ``rules``, typically three or four. Rows are neither exploded nor regrouped: as long as
    ``rules`` is below Spark's broadcast threshold, ``df`` is not shuffled. It may be a streaming DataFrame.
    """
    normalized_rules = rules.select(
        lower("domain_name").alias("_name"), "rule_id", "category", "blocked"
    )
    depth = size(split("_name", r"\."))
    depths = sorted(
        normalized_rules.agg(collect_set(depth)).first()[0], reverse=True
    ) or [1]
    deduped_rules = normalized_rules.groupBy("_name").agg(
        F.min(struct("rule_id", "category", "blocked")).alias("_rule")
    )

    joined = df
    for num_labels in depths:
        suffix = substring_index("host", ".", -num_labels)
        joined = joined.join(deduped_rules, suffix == col("_name"), "left")
        joined = joined.drop("_name").withColumnRenamed("_rule", f"_rule_{num_labels}")
    longest_match = coalesce(*(f"_rule_{num_labels}" for num_labels in depths))
    return joined.select(*df.columns, longest_match.alias("_rule")).select(
        *df.columns, "_rule.*"
    )
