"""K-means clustering of clients by proxy usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    log1p,
    when,
)

from tollbook.functions import fields
from tollbook.functions.clock import HOUR, time_bucket_index
from tollbook.operators.records import filter_dated_records, with_host
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize

_NUM_INITIALIZATIONS = 5
# Skip the remaining initializations once a model leaves at most this fraction of the variance unexplained.
_QUALITY_THRESHOLD = 0.4


def build_usage_profiles(records: DataFrame) -> DataFrame:
    """Return each client's request count, distinct hosts, active hours and 4xx/5xx error rate."""
    # Each record appears in both the host and the hour grouping set, so sum only the hour rows.
    requests, errors = (
        F.sum(when(isnotnull("hour"), col(name))) for name in ("requests", "errors")
    )
    return (
        with_host(filter_dated_records(records))
        .withColumns(
            {
                "hour": time_bucket_index("epoch_second", HOUR),
                "failed": fields.status().between(400, 599),
            }
        )
        .groupingSets(
            [["client_ip", "host"], ["client_ip", "hour"]], "client_ip", "host", "hour"
        )
        .agg(count("*").alias("requests"), count_if("failed").alias("errors"))
        .groupBy("client_ip")
        .agg(
            requests.alias("requests"),
            count("host").alias("host_count"),
            count("hour").alias("active_hours"),
            (errors / requests).alias("error_share"),
        )
    )


def cluster_clients(records: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each client's usage profile with a ``cluster_no`` from 0 to ``num_clusters - 1``.

    Counts are transformed with ``ln(1 + x)``, and all four features are standardized.
    """
    profiles = materialize(build_usage_profiles(records))
    num_clients, num_distinct = profiles.agg(
        count("*"), count_distinct(*profiles.drop("client_ip").columns)
    ).first()
    if num_distinct < 2:
        return profiles.withColumn("cluster_no", lit(0))

    features = [
        log1p("requests"),
        log1p("host_count"),
        log1p("active_hours"),
        col("error_share"),
    ]
    assembled = profiles.withColumn("measures", array_to_vector(array(*features)))
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True
    ).fit(assembled)
    scaled = scaler.transform(assembled)

    models = []
    total_sum_of_squares = (num_clients - 1) * scaler.std.numNonzeros()
    for seed in range(_NUM_INITIALIZATIONS):
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
            predictionCol="cluster_no",
        )
        models.append(k_means.fit(scaled))
        if models[-1].summary.trainingCost <= _QUALITY_THRESHOLD * total_sum_of_squares:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "cluster_no")


def client_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five clusters by proxy usage."""
    return cluster_clients(read_table(spark, data_dir, "log_entries"))
