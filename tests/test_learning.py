"""Test ML jobs for holdout accuracy, data leakage and handling of degenerate input."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    MONDAY,
    arrow_table,
    assert_rows_equal,
    make_entry,
    sql_rows,
    read_table_rows,
)
from tollbook.functions.clock import DAY, HOUR, WEEK, midnight
from tollbook.plans.capacity.hourly import (
    FORECAST_FROM,
    forecast_week,
    hourly_load_forecast,
)
from tollbook.plans.learning.automation import (
    HOLD_OUT_FROM,
    automated_client_scores,
    score_clients,
)
from tollbook.plans.learning.clusters import client_behaviour_clusters, cluster_clients
from tollbook.plans.learning.unusual_days import rank_unusual_days, unusual_client_days
from tollbook.sources.tables import read_table

FORECAST_START = midnight(FORECAST_FROM)


def frame(spark, records):
    return spark.createDataFrame(arrow_table("log_entries", records))


def group_by_client(data_dir):
    rows_by_client = defaultdict(list)
    for row in sql_rows(data_dir, "dated_entries"):
        rows_by_client[row["client_ip"]].append(row)
    return rows_by_client


def test_every_client_has_features_and_cluster_assignment(spark, data_dir):
    expected = [
        (
            client_ip,
            len(rows),
            len({row["host"] for row in rows} - {None}),
            len({row["epoch_second"] // HOUR for row in rows}),
            sum(400 <= (row["status"] or 0) <= 599 for row in rows) / len(rows),
        )
        for client_ip, rows in group_by_client(data_dir).items()
    ]
    clustered_df = client_behaviour_clusters(spark, data_dir)
    assert_rows_equal(
        clustered_df.where("cluster_no BETWEEN 0 AND 4").drop("cluster_no"), expected
    )


@pytest.mark.parametrize("size", ["realistic", "large"])
def test_clusters_are_compact_and_converged(spark, request, size):
    clients = client_behaviour_clusters(spark, request.getfixturevalue(size)).toPandas()
    features = np.column_stack(
        [
            np.log1p(clients[["requests", "host_count", "active_hours"]]),
            clients["error_share"],
        ]
    )
    features, assignments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), clients["cluster_no"].to_numpy()
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [features[assignments == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == assignments
    ).mean() >= 0.95
    assert ((features - centroids[assignments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("requests", [[1], [1] * 7, [1, 2], [1, 1, 5, 5, 30]])
def test_identical_clients_share_cluster_with_fewer_than_k_distinct_profiles(
    spark, requests
):
    records = [
        make_entry(MONDAY, f"10.0.0.{n}")
        for n, count in enumerate(requests)
        for _ in range(count)
    ]
    clusters_df = (
        cluster_clients(frame(spark, records))
        .groupBy("cluster_no")
        .agg(F.max("requests"), F.count("*"))
    )
    assert_rows_equal(clusters_df.drop("cluster_no"), Counter(requests).items())


def test_every_client_has_latest_label_and_score(spark, data_dir):
    labels_by_client = defaultdict(list)
    for label in read_table_rows(data_dir, "client_labels"):
        if label["automated"] is not None:
            labels_by_client[label["client_ip"]].append(
                (label["reviewed_at"], label["automated"])
            )
    expected = []
    for client_ip in group_by_client(data_dir):
        reviewed_at, automated = max(labels_by_client[client_ip], default=(None, None))
        expected.append(
            (
                client_ip,
                (
                    "unlabelled"
                    if not reviewed_at
                    else "train" if reviewed_at < HOLD_OUT_FROM else "test"
                ),
                automated,
            )
        )
    assert_rows_equal(
        automated_client_scores(spark, data_dir)
        .where("score BETWEEN 0 AND 1")
        .drop("score"),
        expected,
    )


def test_scores_meet_holdout_auc_threshold_without_label_leakage(spark, large):
    scored_df = automated_client_scores(spark, large)
    holdout = scored_df.where("split_name = 'test'").collect()
    bot_scores, human_scores = (
        np.array([row.score for row in holdout if row.automated is label])
        for label in (True, False)
    )
    assert (bot_scores[:, None] > human_scores).mean() >= 0.8

    flipped_label = col("automated") != (col("reviewed_at") >= HOLD_OUT_FROM)
    labels_df = read_table(spark, large, "client_labels").withColumn(
        "automated", flipped_label
    )
    rescored_df = score_clients(
        read_table(spark, large, "log_entries"), labels_df, HOLD_OUT_FROM
    )
    assert_rows_equal(
        rescored_df.select("client_ip", "score"),
        scored_df.select("client_ip", "score").collect(),
    )


def test_single_class_training_data_yields_neutral_scores(spark, realistic):
    labels_df = read_table(spark, realistic, "client_labels").where("automated")
    scored_df = score_clients(
        read_table(spark, realistic, "log_entries"), labels_df, HOLD_OUT_FROM
    )
    assert_rows_equal(scored_df.select("score").distinct(), [(0.5,)])


def test_forecast_includes_actual_requests_for_every_hour(spark, data_dir):
    hourly_counts = Counter(
        row["epoch_second"] // HOUR * HOUR
        for row in sql_rows(data_dir, "dated_entries")
    )
    forecast_df = hourly_load_forecast(spark, data_dir).where(
        "predicted_requests BETWEEN 0 AND 1e9"
    )
    expected = [
        (hour, hourly_counts[hour])
        for hour in range(FORECAST_START, FORECAST_START + WEEK, HOUR)
    ]
    assert_rows_equal(forecast_df.drop("predicted_requests"), expected)


def test_forecast_beats_constant_baseline_without_data_leakage(spark, large):
    history_df = read_table(spark, large, "log_entries").where(
        col("ts") < FORECAST_START
    )
    last_week_count = history_df.where(col("ts") >= FORECAST_START - WEEK).count()
    forecast_df = hourly_load_forecast(spark, large)
    _, actual, predicted = np.array(forecast_df.collect()).T
    assert last_week_count / 2 <= predicted.sum() <= 2 * last_week_count
    assert (
        abs(actual - predicted).mean()
        <= 0.7 * abs(actual - last_week_count / 168).mean()
    )
    assert_rows_equal(
        forecast_week(history_df, FORECAST_FROM).drop("actual_requests"),
        forecast_df.drop("actual_requests").collect(),
    )


@pytest.mark.parametrize(
    ("times", "total"),
    [([FORECAST_START + 5], 0), ([3.0, *[FORECAST_START - 1] * 40], 40)],
    ids=["no history", "one busy second"],
)
def test_forecast_preserves_total_volume_with_sparse_history(spark, times, total):
    forecast_df = forecast_week(
        frame(spark, [make_entry(ts) for ts in times]), FORECAST_FROM
    )
    assert forecast_df.agg(F.sum("predicted_requests")).first()[0] == pytest.approx(
        total
    )


def test_forecast_uses_old_history_and_ignores_outlier_timestamps(spark):
    noon_records = [
        make_entry(FORECAST_START - 20 * WEEK + day * DAY + 12 * HOUR)
        for day in range(14)
        for _ in range(100)
    ]
    outliers = [make_entry(week * WEEK) for week in range(30)]
    predicted = dict(
        forecast_week(frame(spark, noon_records + outliers), FORECAST_FROM)
        .drop("actual_requests")
        .collect()
    )
    assert sum(predicted.values()) == pytest.approx(700)
    assert [
        predicted[FORECAST_START + hour * HOUR] for hour in (0, 11, 12)
    ] == pytest.approx([0, 15, 70])


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    def make_daily_entries(client_ip, day, requests=12, first_hour=9, site="usual"):
        return [
            make_entry(
                MONDAY + day * DAY + (first_hour + n % 6) * HOUR,
                client_ip,
                url=f"http://{site}{n % 6}.test/",
            )
            for n in range(requests + day % 3)
        ]

    anomalies = {
        "volume": {"requests": 600},
        "hours": {"first_hour": 0},
        "hosts": {"site": "strange"},
    }
    records = [
        row
        for client_ip in [*anomalies, "steady"]
        for day in range(9)
        for row in make_daily_entries(client_ip, day)
    ]
    records += [
        row
        for client_ip, overrides in anomalies.items()
        for row in make_daily_entries(client_ip, 9, **overrides)
    ]
    records += [
        row
        for day in range(9)
        for row in make_daily_entries("explorer", day, site=f"new-on-{day}-")
    ]
    records += make_daily_entries("newcomer", 9, requests=900)

    ranked_df = rank_unusual_days(frame(spark, records))
    top_ranked_df = ranked_df.where("place <= 4").select(
        "client_ip", "main_reason", "baseline", "log_day"
    )
    expected = [
        *((name, name, "own") for name in anomalies),
        ("newcomer", "volume", "all_clients"),
    ]
    assert_rows_equal(top_ranked_df, [(*row, dt.date(2024, 2, 14)) for row in expected])
    assert ranked_df.where("place > 4 AND score > 0.2").isEmpty()


def test_traffic_spike_ranks_above_outlier_timestamp(spark):
    def make_baseline_week(client_ip):
        return [
            make_entry(MONDAY + day * DAY, client_ip)
            for day in range(7)
            for _ in range(100)
        ]

    records = [
        *make_baseline_week("stray"),
        make_entry(7, "stray"),
        *make_baseline_week("surge"),
        *[make_entry(MONDAY, "surge")] * 900,
    ]
    assert_rows_equal(
        rank_unusual_days(frame(spark, records)).where("place = 1").select("client_ip"),
        [("surge",)],
    )


def test_unusual_days_cover_every_day_of_every_client(spark, data_dir):
    expected = []
    for client_ip, rows in group_by_client(data_dir).items():
        days = {row["log_day"] for row in rows}
        for day in days:
            counts = [sum(row["log_day"] == day for row in rows)]
            for get_feature in (
                lambda row: row["epoch_second"] // HOUR % 24,
                lambda row: row["host"],
            ):
                day_values = {
                    get_feature(row) for row in rows if row["log_day"] == day
                } - {None}
                counts += [
                    len(day_values),
                    len(
                        day_values
                        - {get_feature(row) for row in rows if row["log_day"] != day}
                    ),
                ]
            expected.append((client_ip, day, *counts))
    ranked_df = unusual_client_days(spark, data_dir)
    feature_columns = [
        "requests",
        "active_hours",
        "unusual_hours",
        "host_count",
        "unusual_hosts",
    ]
    assert_rows_equal(
        ranked_df.select("client_ip", "log_day", *feature_columns), expected
    )
    scores = dict(ranked_df.select("place", "score").collect())
    assert [scores[index + 1] for index in range(len(expected))] == sorted(
        scores.values(), reverse=True
    )
