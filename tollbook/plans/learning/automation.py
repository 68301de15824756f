"""Classification of clients as automated or human, trained on analyst labels."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    log1p,
    struct,
    upper,
    when,
)

from tollbook.functions import fields
from tollbook.functions.clock import HOUR, hour_of_day, is_weekend, time_bucket_index
from tollbook.operators.records import filter_dated_records, with_host
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize

HOLD_OUT_FROM = dt.datetime(2024, 3, 14, tzinfo=dt.timezone.utc)


def build_traffic_features(records: DataFrame) -> DataFrame:
    """Return ``(client_ip, features)``, with a numeric array describing request volume, timing and content."""
    media_type = fields.media_type()
    indicators = {
        "signed_in": fields.authenticated_user().isNotNull(),
        "at_night": ~hour_of_day("epoch_second").between(6, 19),
        "at_weekend": is_weekend("log_day"),
        "failed": fields.status() >= 400,
        "cached": fields.is_cache_hit(),
        "posted": upper("http_method") == "POST",
        "tunnelled": upper("http_method") == "CONNECT",
        "with_query": col("url").contains("?"),
        "pages": media_type == "text/html",
        "images": media_type.startswith("image/"),
        "api_calls": media_type == "application/json",
    }
    hourly_host_stats = (
        with_host(filter_dated_records(records))
        .groupBy(
            "client_ip", "host", time_bucket_index("epoch_second", HOUR).alias("hour")
        )
        .agg(
            count("*").alias("requests"),
            F.sum(length(F.bin(greatest("response_size", lit(0))))).alias("size_bits"),
            *(
                count_if(condition).alias(name)
                for name, condition in indicators.items()
            ),
        )
    )
    requests = F.sum("requests")
    counts = [
        requests,
        count("*"),
        F.max("requests"),
        count_distinct("host"),
        count_distinct("hour"),
    ]
    means = [F.sum(name) / requests for name in ("size_bits", *indicators)]
    return hourly_host_stats.groupBy("client_ip").agg(
        array(*map(log1p, counts), *means).alias("features")
    )


def get_latest_labels(labels: DataFrame, hold_out_from: dt.datetime) -> DataFrame:
    """Return each client's latest non-null label and its ``train`` or ``test`` split. Ties resolve to true."""
    latest = F.max(struct("reviewed_at", "automated"))
    split = when(latest["reviewed_at"] < hold_out_from, "train").otherwise("test")
    valid_labels = labels.dropna(subset="automated")
    return valid_labels.groupBy("client_ip").agg(
        split.alias("split_name"), latest["automated"].alias("automated")
    )


def score_clients(
    records: DataFrame, labels: DataFrame, hold_out_from: dt.datetime
) -> DataFrame:
    """Return every client with its label, if any, and its predicted probability of being automated as ``score``.

    Fits a regularized logistic regression on labels assigned before ``hold_out_from``; later labels are
    included for evaluation only. If the training set lacks either class, all scores are 0.5.
    """
    clients = materialize(build_traffic_features(records)).withColumn(
        "features", array_to_vector("features")
    )
    latest_labels = get_latest_labels(labels, hold_out_from)
    train_clients = clients.join(
        latest_labels.filter(col("split_name") == "train"), "client_ip"
    )
    train_set = materialize(
        train_clients.select("features", col("automated").cast("double").alias("label"))
    )

    scored = clients.join(latest_labels, "client_ip", "left")
    score = lit(0.5)
    if train_set.select("label").distinct().count() == 2:
        scored = (
            LogisticRegression(regParam=0.01, tol=1e-4).fit(train_set).transform(scored)
        )
        # Round off the floating-point noise caused by summing gradients in task completion order.
        score = F.round(vector_to_array("probability")[1], 6)
    return scored.fillna("unlabelled", "split_name").select(
        *latest_labels.columns, score.alias("score")
    )


def automated_client_scores(
    spark: SparkSession, data_dir: str, hold_out_from: dt.datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Score how likely each client is to be automated, using a model trained on analyst labels."""
    records, labels = (
        read_table(spark, data_dir, name) for name in ("log_entries", "client_labels")
    )
    return score_clients(records, labels, hold_out_from)
