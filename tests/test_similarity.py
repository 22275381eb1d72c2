"""Test the edit-distance join against a brute-force comparison of all pairs."""

import random

import pytest

from hitledger.operators.similarity import edit_distance_join
from hitledger.plans.reliability import not_found_suggestions
from tests.compare import assert_same_rows, to_rows, run_sql


def bounded_edit_distance(a, b, limit=2):
    """Return the Levenshtein distance, capped at ``limit`` + 1."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not limit:
        return min(len(a) + len(b), limit + 1)
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return 1 + min(bounded_edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def add_typos(rng, text, alphabet):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(("edits", "crowd"), [(1, 3), (2, 3), (2, 10_000)])
def test_edit_distance_join_matches_brute_force(spark, edits, crowd):
    rng = random.Random(crowd)
    alphabet = "ab/\U0001f33f"
    targets = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(20), 300] * 3
    }
    targets |= {
        f"/one/long/common/prefix/{n}/and/a/common/suffix.html" for n in range(95, 125)
    }
    probes = {add_typos(rng, target, alphabet) for target in sorted(targets) * 3}
    expected = {
        (probe, target, distance)
        for probe in probes
        for target in targets
        if (distance := bounded_edit_distance(probe, target)) <= edits
    }
    input_dfs = (
        spark.createDataFrame([(text,) for text in strings])
        for strings in (probes, targets)
    )
    assert (
        set(to_rows(edit_distance_join(*input_dfs, edits, crowd).distinct()))
        == expected
    )


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_not_found_suggestions(spark, data_dirs, data):
    counts_sql = """
        SELECT split_part(endpoint, '?', 1) AS path,
               count(*) FILTER (status = 200), count(*) FILTER (status = 404)
        FROM request_history WHERE path <> '' GROUP BY path
    """
    path_counts = to_rows(run_sql(counts_sql, data_dirs[data]))
    expected = []
    for path, success_count, not_found_count in path_counts:
        if not_found_count and not success_count:
            distance, _, best_match = min(
                (bounded_edit_distance(path, p), -hits, p)
                for p, hits, _ in path_counts
                if hits
            )
            expected.append(
                (
                    path,
                    not_found_count,
                    *((best_match, distance) if distance <= 2 else [None] * 2),
                )
            )
    assert {row[3] for row in expected} == {1, 2, None}
    assert_same_rows(to_rows(not_found_suggestions(spark, data_dirs[data])), expected)
