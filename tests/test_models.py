"""Test the models for accuracy on held-out data, data leakage and edge-case handling."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from hitledger.functions import clock
from hitledger.jobs.scoring import publish_scores, read_quality_metrics
from hitledger.models import anomalies, forecast, not_found, robots, segments, templates
from hitledger.models.evaluation import evaluate_roc_auc
from hitledger.models.recommend import PageRecommender
from hitledger.plans import learning
from hitledger.plans.definitions import PAGE_VIEW_CTES
from hitledger.sources.tables import read_history, read_table
from tests import tables
from tests.compare import assert_same_rows, to_rows, run_sql
from tests.tables import NOON, make_request


def roc_auc(labels, scores):
    labels = np.asarray(labels, bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(scores).rank().to_numpy()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_published_roc_auc_is_exact_with_tied_scores(spark, store):
    rows = [(n % 3 == 0, n * n % 7 / 7) for n in range(50)]
    scores_df = spark.createDataFrame(rows, "label boolean, score double")
    publish_scores(
        store, "toy", scores_df, lambda df: evaluate_roc_auc(df, "label", "score")
    )
    expected = {"positives": 17, "negatives": 33, "roc_auc": roc_auc(*zip(*rows))}
    assert read_quality_metrics(store, "toy") == pytest.approx(expected)


def test_forecast_outperforms_mean_baseline(spark, data_dirs):
    history_df = read_history(spark, data_dirs["sf0.1"])
    forecast_df = forecast.forecast_hourly_requests(
        history_df, learning.FORECAST_CUTOFF
    )
    timestamps = (
        run_sql("SELECT time FROM request_history", data_dirs["sf0.1"]).to_pandas().time
    )
    hourly_counts = (
        timestamps.dt.floor("h").value_counts().sort_index().asfreq("h", fill_value=0)
    )
    actual = hourly_counts[learning.FORECAST_CUTOFF :]
    training = hourly_counts[:-168]

    forecast_pdf = forecast_df.toPandas().set_index("hour_start").sort_index()
    assert forecast_pdf.actual.to_dict() == actual.to_dict()
    rmse = [
        math.sqrt(((predicted - actual) ** 2).mean())
        for predicted in (forecast_pdf.forecast, training.mean())
    ]
    assert list(forecast.forecast_errors(forecast_df).first()) == pytest.approx(rmse)
    assert rmse[0] < 0.75 * rmse[1]


def test_forecast_reproduces_daily_seasonality_and_ignores_data_after_cutoff(spark):
    cutoff = NOON + timedelta(days=34, hours=12)
    daily_requests = [
        make_request(time=(day * 24 - 12) * clock.HOUR) for day in range(35)
    ] * 3
    held_out = [make_request(time=cutoff + timedelta(hours=1))] * 50 + [
        make_request(time=None)
    ]
    epoch_request = make_request(time=datetime(1970, 1, 1))
    for training, midnight_count in [
        (daily_requests, 3),
        ([*daily_requests, epoch_request], 3),
        ([], 0),
    ]:
        forecast_df = forecast.forecast_hourly_requests(
            tables.history(spark, training + held_out), cutoff, 48
        )
        predictions = [
            row.forecast for row in forecast_df.orderBy("hour_start").collect()
        ]
        assert predictions == pytest.approx(([midnight_count] + [0] * 23) * 2)


def test_robot_classifier_is_accurate_without_label_leakage(spark, data_dirs):
    history_df = read_history(spark, data_dirs["sf0.01"])
    labels_df = read_table(spark, data_dirs["sf0.01"], "host_labels")
    scored_df = learning.classify_robot_hosts(spark, data_dirs["sf0.01"])
    held_out_pdf = scored_df.where("split = 'test'").toPandas()
    assert roc_auc(held_out_pdf.is_robot, held_out_pdf.robot_score) > 0.9

    flipped_labels_df = labels_df.withColumn(
        "is_robot", expr("is_robot <> (label_id % 4 = 0)")
    )
    rescored_df = robots.classify_robot_hosts(history_df, flipped_labels_df)
    assert_same_rows(
        to_rows(rescored_df.drop("is_robot")), to_rows(scored_df.drop("is_robot"))
    )


def test_robot_classifier_returns_latest_label_and_score_per_host(spark, data_dirs):
    latest_labels_sql = """
        SELECT host, CASE WHEN label_id % 4 = 0 THEN 'test' WHEN label_id % 4 > 0 THEN 'train'
                          ELSE 'unlabelled' END, is_robot
        FROM (SELECT DISTINCT host FROM request_history WHERE host <> '')
        LEFT JOIN (FROM host_labels WHERE is_robot IS NOT NULL) USING (host)
        QUALIFY row_number() OVER (PARTITION BY host ORDER BY labelled_at DESC, label_id DESC) = 1
    """
    scored_rows = to_rows(learning.classify_robot_hosts(spark, data_dirs["awkward"]))
    assert_same_rows(
        [row[:3] for row in scored_rows],
        to_rows(run_sql(latest_labels_sql, data_dirs["awkward"])),
    )
    assert all(0 <= row[3] <= 1 for row in scored_rows)


@pytest.mark.parametrize("data", ["sf0.001", "sf0.1", "awkward"])
def test_segments_have_low_within_cluster_variance(spark, data_dirs, data):
    features_sql = """
        SELECT host, ln(count(*)), avg((status = 404)::INT),
               avg((endpoint LIKE '%/' OR endpoint LIKE '%.html')::INT), ln(1 + avg(content_size))
        FROM request_history WHERE host <> '' GROUP BY host
    """
    rows = to_rows(learning.cluster_hosts(spark, data_dirs[data]))
    assert_same_rows(
        [row[:5] for row in rows], to_rows(run_sql(features_sql, data_dirs[data]))
    )

    points, cluster_ids = np.array([row[1:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() > 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() < 0.35 * (points**2).sum()


def test_identical_hosts_share_a_segment(spark):
    history_df = tables.history(
        spark, [make_request(f"{n}.example", size=7) for n in range(3)]
    )
    assert {row.segment for row in segments.cluster_hosts(history_df).collect()} == {0}


def viewed_pages(data_dir):
    train_pages = defaultdict(set)
    test_pages = defaultdict(set)
    views = run_sql(
        f"WITH {PAGE_VIEW_CTES} SELECT host, page, time FROM views", data_dir
    )
    for host, page, time in to_rows(views):
        (train_pages if time < learning.RECOMMENDATION_CUTOFF else test_pages)[
            host
        ].add(page)
    return train_pages, test_pages


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_recommendations_are_top_scoring_unseen_pages(spark, data_dirs, data):
    def get_directory(page):
        return page.partition("?")[0].rpartition("/")[:2]

    train_pages, _ = viewed_pages(data_dirs[data])
    viewer_counts = Counter(page for pages in train_pages.values() for page in pages)
    dir_counts = Counter(map(get_directory, viewer_counts.elements()))
    recommendations = defaultdict(list)
    for host, *recommendation in sorted(
        to_rows(learning.recommend_pages(spark, data_dirs[data]))
    ):
        recommendations[host].append(recommendation)

    assert recommendations and set(recommendations) <= set(train_pages)
    for host, pages in train_pages.items():
        host_dir_counts = Counter(map(get_directory, pages))
        scores = {
            page: host_dir_counts[get_directory(page)]
            / len(pages)
            * count
            / dir_counts[get_directory(page)]
            / 3
            + count / viewer_counts.total() * 2 / 3
            for page, count in viewer_counts.items()
            if page not in pages
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [position for position, _, _ in recommendations[host]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({page for _, page, _ in recommendations[host]}) == len(top_scores)
        assert [score for _, _, score in recommendations[host]] == pytest.approx(
            top_scores
        )
        assert [scores[page] for _, page, _ in recommendations[host]] == pytest.approx(
            top_scores
        )


def test_recommendations_outperform_popularity_baseline(spark, data_dirs):
    train_pages, test_pages = viewed_pages(data_dirs["sf0.1"])
    viewer_counts = Counter(page for pages in train_pages.values() for page in pages)
    popular_pages = sorted(viewer_counts, key=lambda page: (-viewer_counts[page], page))
    baseline_hits = sum(
        not test_pages[host].isdisjoint(
            [p for p in popular_pages[: len(pages) + 5] if p not in pages][:5]
        )
        for host, pages in train_pages.items()
    )
    model = PageRecommender(
        read_history(spark, data_dirs["sf0.1"]), learning.RECOMMENDATION_CUTOFF
    )
    recommendations_df = model.recommendations()
    hits = len(
        {
            row.host
            for row in recommendations_df.collect()
            if row.page in test_pages[row.host]
        }
    )
    assert to_rows(model.hits(recommendations_df)) == [(hits, baseline_hits)]
    assert hits > 1.1 * baseline_hits


def test_404_predictions_have_high_roc_auc(spark, data_dirs):
    scored_pdf = learning.predict_not_found(spark, data_dirs["sf0.1"]).toPandas()
    assert roc_auc(scored_pdf.is_not_found, scored_pdf.probability) > 0.95


def test_404_predictions_cover_all_held_out_requests_without_label_leakage(
    spark, data_dirs
):
    cutoff = learning.NOT_FOUND_CUTOFF
    history_df = read_history(spark, data_dirs["awkward"])
    scored_df = not_found.predict_not_found(history_df, cutoff)
    held_out_sql = (
        f"SELECT request_id, status = 404 FROM request_history WHERE time >= '{cutoff}'"
    )
    expected = to_rows(run_sql(held_out_sql, data_dirs["awkward"]))
    assert_same_rows(
        [row[:2] for row in to_rows(scored_df) if 0 <= row[2] <= 1], expected
    )

    is_held_out = col("time") >= clock.timestamp_literal(cutoff)
    masked_columns = {
        c: when(is_held_out, 404).otherwise(col(c)) for c in ("status", "content_size")
    }
    rescored_df = not_found.predict_not_found(
        history_df.withColumns(masked_columns), cutoff
    )
    assert_same_rows(
        to_rows(rescored_df.drop("is_not_found")),
        to_rows(scored_df.drop("is_not_found")),
    )
    untrained_scores_df = not_found.predict_not_found(
        history_df.where(is_held_out), cutoff
    )
    assert {row.probability for row in untrained_scores_df.collect()} == {0.5}


def test_injected_anomalies_are_flagged_with_reason(spark):
    normal_rows = [
        make_request(f"{host}.example", f"/{n % 4}.html", time=n * 45)
        for host in range(250)
        for n in range(1 + host % 9)
    ]
    scanner_rows = [
        make_request("scanner.example", f"/{n}.php", 404, 0, time=n * 60)
        for n in range(4)
    ]
    flood_rows = [make_request("flood.example")] * 500
    incomplete_rows = [make_request(""), make_request(time=None)]
    host_days_df = anomalies.anomalous_host_days(
        tables.history(spark, normal_rows + scanner_rows + flood_rows + incomplete_rows)
    )
    assert host_days_df.count() == 252
    reason_by_host = {
        row.host: row.reason for row in host_days_df.where("is_anomalous").collect()
    }
    assert reason_by_host == {
        "scanner.example": "missing_endpoints",
        "flood.example": "requests",
    }


def test_robots_are_overrepresented_in_anomalous_host_days(spark, data_dirs):
    labels_df = robots.get_latest_labels(
        read_table(spark, data_dirs["sf0.1"], "host_labels")
    )
    host_days_pdf = (
        learning.anomalous_host_days(spark, data_dirs["sf0.1"])
        .join(labels_df, "host")
        .toPandas()
    )
    assert (
        host_days_pdf[host_days_pdf.is_anomalous].is_robot.mean()
        > 2 * host_days_pdf.is_robot.mean()
    )


def test_endpoint_templates_infer_routes_from_paths(spark):
    paths = [
        f"/user/u{n}x/{page}.html" for n in range(99) for page in ("posts", "likes")
    ]
    paths += [f"/item/{n}?ref={n}" for n in range(60)] + [
        f"/img/p{n}.PNG" for n in range(70)
    ]
    paths += ["/", "", "/user/u1x/posts.htmll"]
    history_df = tables.history(spark, [make_request(endpoint=path) for path in paths])
    templates_df = templates.endpoint_templates(history_df)
    assert {row.template: row.requests for row in templates_df.collect()} == {
        "/user/{name}/posts.html": 99,
        "/user/{name}/likes.html": 99,
        "/user/{name}/{name}": 1,
        "/item/{number}": 60,
        "/img/{name}.png": 70,
        "/": 1,
        "": 1,
    }


@pytest.mark.parametrize(("data", "at_most"), [("sf0.1", 150), ("awkward", 30)])
def test_endpoint_templates_cover_all_traffic_with_low_cardinality(
    spark, data_dirs, data, at_most
):
    totals_sql = "SELECT count(DISTINCT endpoint), count(*), sum(content_size) FROM request_history"
    templates_pdf = learning.endpoint_templates(spark, data_dirs[data]).toPandas()
    assert len(templates_pdf) <= at_most
    totals = templates_pdf[["endpoints", "requests", "total_bytes"]].sum()
    assert [tuple(totals)] == to_rows(run_sql(totals_sql, data_dirs[data]))
