"""Client rankings and request count distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, row_number, try_divide

from tollbook.functions.aggregates import traffic_totals
from tollbook.operators.metrics import count_requests_per_client
from tollbook.operators.ordered import with_global_row_number
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def find_top_clients_per_day(records: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` clients by requests, with their daily share and previous-day count.

    Spark applies the ``row_number`` limit in each task before the shuffle, so no single partition
    has to hold all of a day's clients.
    """
    counts = materialize(
        filter_dated_records(records)
        .groupBy("log_day", "client_ip")
        .agg(count("*").alias("requests"))
    )
    rank = row_number().over(
        Window.partitionBy("log_day").orderBy(desc("requests"), "client_ip")
    )
    top_clients = counts.withColumn("place", rank).filter(col("place") <= top_n)
    daily_totals = counts.groupBy("log_day").agg(F.sum("requests").alias("total"))
    previous_day_counts = counts.select(
        date_add("log_day", 1).alias("log_day"),
        "client_ip",
        col("requests").alias("previous_requests"),
    )
    share = (col("requests") / col("total")).alias("share")
    return (
        top_clients.join(daily_totals, "log_day")
        .join(previous_day_counts, ["log_day", "client_ip"], "left")
        .select("log_day", "place", "client_ip", "requests", share, "previous_requests")
        .fillna(0, "previous_requests")
    )


def top_clients_per_day(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Report each day's ``top_n`` busiest clients, with their daily share and previous-day count."""
    return find_top_clients_per_day(read_table(spark, data_dir, "log_entries"), top_n)


def rank_by_bytes(records: DataFrame) -> DataFrame:
    """Rank all clients by bytes and add running totals, processing ranges in parallel."""
    client_totals = materialize(records.groupBy("client_ip").agg(*traffic_totals()))
    total_bytes = client_totals.agg(F.sum("bytes_count")).scalar()
    ranked = with_global_row_number(
        client_totals,
        [desc("bytes_count"), "client_ip"],
        running_bytes=(F.sum, col("bytes_count")),
    )
    return ranked.withColumn("running_share", try_divide("running_bytes", total_bytes))


def client_bandwidth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by bytes, with running totals that show how concentrated the traffic is."""
    return rank_by_bytes(read_table(spark, data_dir, "log_entries"))


def compute_request_count_distribution(records: DataFrame) -> DataFrame:
    """Return a histogram of requests per client, with cumulative client counts.

    N records yield at most sqrt(2N) distinct counts, so the final unpartitioned window stays small.
    """
    return (
        count_requests_per_client(records)
        .groupBy("requests")
        .agg(
            count("*").alias("client_count"),
            F.min("client_ip").alias("smallest_client_ip"),
        )
        .withColumn(
            "clients_up_to", F.sum("client_count").over(Window.orderBy("requests"))
        )
    )


def client_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by number of requests, showing ties that a single least frequent IP would hide."""
    return compute_request_count_distribution(
        parse_lines(read_table(spark, data_dir, "log_lines"))
    )
