"""Test approximate aggregations and host sampling against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from hitledger.operators.audience import sample_hosts
from hitledger.plans import audience, estimates
from hitledger.plans.definitions import LOG_CTES
from hitledger.sources.tables import read_history
from tests.compare import assert_same_rows, to_rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def test_approx_unique_hosts(spark, data_dir):
    exact_sql = f"""
        WITH {LOG_CTES}
        SELECT grain, date_trunc(grain, time)::DATE, count(*), count(DISTINCT host)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM requests)
        WHERE time IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    estimated_rows = sorted(to_rows(estimates.approx_unique_hosts(spark, data_dir)))
    for actual, expected in zip(
        estimated_rows, to_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.03, abs=1)


def test_approx_endpoint_audience(spark, data_dir):
    exact_sql = "SELECT endpoint, count(*), count(DISTINCT host) FROM request_history GROUP BY ALL"
    estimated_rows = sorted(
        to_rows(estimates.approx_endpoint_audience(spark, data_dir))
    )
    for actual, expected in zip(
        estimated_rows, sorted(to_rows(run_sql(exact_sql, data_dir))), strict=True
    ):
        assert actual[:2] == expected[:2] and 1 <= actual[2] <= actual[1]
        assert actual[2] == pytest.approx(expected[2], rel=0.05, abs=1)


def test_approx_size_quantiles(spark, data_dir):
    exact_sql = f"WITH {LOG_CTES} SELECT time::DATE, list_sort(list(content_size)) FROM requests GROUP BY 1"
    sizes_by_day = dict(to_rows(run_sql(exact_sql, data_dir)))
    for day, count, *quantiles in to_rows(
        estimates.approx_size_quantiles(spark, data_dir)
    ):
        sizes = sizes_by_day.pop(day)
        assert count == len(sizes) and quantiles == sorted(quantiles)
        for probability, size in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not sizes_by_day


def test_approx_heavy_hitters(spark, data_dir):
    exact_sql = f"""
        WITH {LOG_CTES}
        SELECT 'host', host, count(*) FROM requests GROUP BY host
        UNION ALL SELECT 'endpoint', endpoint, count(*) FROM requests GROUP BY endpoint
    """
    exact_counts = {
        (kind, item): count
        for kind, item, count in to_rows(run_sql(exact_sql, data_dir))
    }
    total = sum(exact_counts.values()) // 2
    heavy_hitters = to_rows(estimates.approx_heavy_hitters(spark, data_dir))
    for kind, item, estimate, reported_total in heavy_hitters:
        count = exact_counts.pop((kind, item))
        assert reported_total == total and count >= 0.008 * total
        assert abs(estimate - count) <= 0.0005 * total
    assert max(exact_counts.values()) < 0.01 * total


def test_sample_hosts_keeps_all_rows_per_host_and_is_independent_of_other_rows(
    spark, data_dir
):
    all_rows = to_rows(run_sql("FROM request_history WHERE host <> ''", data_dir))
    sampled_rows = to_rows(audience.sample_hosts(spark, data_dir))
    all_hosts, sampled_hosts = (
        {row[1] for row in rows} for rows in (all_rows, sampled_rows)
    )
    assert_same_rows(sampled_rows, [row for row in all_rows if row[1] in sampled_hosts])
    assert (
        abs(len(sampled_hosts) - len(all_hosts) / 10) <= 1.2 * len(all_hosts) ** 0.5 + 1
    )

    sampled_404_df = sample_hosts(
        read_history(spark, data_dir).where("status = 404").repartition(3)
    )
    assert_same_rows(
        to_rows(sampled_404_df), [row for row in sampled_rows if row[5] == 404]
    )
