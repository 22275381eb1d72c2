"""Exact similarity join for edit distance 1 or 2, using blocking to avoid a cross join.

Each string is split into six segments. Two edits affect at most two segments, so matching strings
are identical outside some pair of segments, allowing each of the pair to differ in length by one
character. For each such choice the pair is masked and the string is assigned to a bucket keyed by
the remaining text. Only strings that share a bucket are compared.

Paths often differ only in a short substring, such as an ID, which creates hot buckets. These are
split recursively by applying the same scheme to the two masked segments, until at most two
characters are masked. For edit distance 1, a single segment is masked instead.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    xxhash64,
)

from hitledger.sources.scratch import Workspace, materialize

_NUM_SEGMENTS = 6
# Each string expands to up to 135 buckets, so this many strings keeps tasks reasonably sized.
_STRINGS_PER_TASK = 20_000


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_edits: int, hot_threshold: int = 128
) -> DataFrame:
    """Return every ``(probe, target, distance)`` within ``max_edits``, which must be 1 or 2.

    Both inputs must have a single string column. Buckets with more than ``hot_threshold`` strings
    on both sides are split, which affects performance but not the result. Candidates are paired by
    ID, and the strings are joined back once per distinct pair.
    """
    if max_edits not in (1, 2):
        raise ValueError("edits must be 1 or 2")
    with Workspace() as workspace:
        probes, targets = (
            workspace.keep(
                df.toDF("text").withColumn("id", monotonically_increasing_id())
            )
            for df in (probes, targets)
        )
        distance = levenshtein("probe", "target", max_edits).alias("distance")
        return materialize(
            _candidates(probes, targets, max_edits, hot_threshold, workspace)
            .join(probes.toDF("probe", "probe_id"), "probe_id")
            .join(targets.toDF("target", "target_id"), "target_id")
            .select("probe", "target", distance)
            .where(col("distance") >= 0)
        )


def _candidates(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    hot_threshold: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the distinct ``(probe_id, target_id)`` pairs that share a bucket."""

    def assign_buckets(strings: DataFrame, length_tolerance: int) -> DataFrame:
        parallelism = strings.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, strings.count() // _STRINGS_PER_TASK)
        return workspace.keep(
            _assign_blocking_buckets(
                strings.repartition(num_partitions, "id"), max_edits, length_tolerance
            )
        )

    probes, targets = (
        df.selectExpr("id", "0L AS bucket", "text AS ignored")
        for df in (probes, targets)
    )
    candidate_dfs = []
    while True:
        probes, targets = assign_buckets(probes, length_tolerance=1), assign_buckets(
            targets, length_tolerance=0
        )
        hot_buckets = workspace.keep(
            _find_hot_buckets(
                targets.where(length("ignored") > max_edits), hot_threshold
            )
        )
        if not hot_buckets.isEmpty():
            hot_buckets = workspace.keep(
                _find_hot_buckets(
                    probes.join(hot_buckets, "bucket", "left_semi"), hot_threshold
                )
            )
        if hot_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                candidate_dfs,
                _generate_candidate_pairs(probes, targets),
            ).distinct()
        candidate_dfs.append(
            _generate_candidate_pairs(
                probes, targets.join(hot_buckets, "bucket", "left_anti")
            )
        )
        probes, targets = (
            df.join(hot_buckets, "bucket", "left_semi") for df in (probes, targets)
        )


def _assign_blocking_buckets(
    strings: DataFrame, max_edits: int, length_tolerance: int
) -> DataFrame:
    """Bucket ``ignored`` by masking each segment pair i, j, each resized by up to ``length_tolerance``."""

    def explode_sequence(first: Column | int, last: int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    text = col("ignored")
    i = col("i")
    j = col("j")
    i_shift = col("grown_i")
    total_shift = col("grown_i") + col("grown_j")
    target_length = length(text) - total_shift

    def get_segment_start(segment: Column) -> Column:
        return (segment * target_length / _NUM_SEGMENTS).cast("int")

    def slice_text(begin: str, end: str) -> Column:
        return substring(text, col(begin) + 1, col(end) - col(begin))

    offsets = {
        "begin": lit(0),
        "i_begin": get_segment_start(i),
        "i_end": get_segment_start(i + 1) + i_shift,
        "j_begin": get_segment_start(j) + i_shift,
        "j_end": get_segment_start(j + 1) + total_shift,
        "end": length(text),
    }
    unmasked = [
        slice_text("begin", "i_begin"),
        slice_text("i_end", "j_begin"),
        slice_text("j_end", "end"),
    ]
    # For a single edit, j is an empty segment past the end of the string.
    return (
        strings.withColumn("i", explode_sequence(0, _NUM_SEGMENTS - max_edits))
        .withColumn(
            "j",
            (
                explode_sequence(i + 1, _NUM_SEGMENTS - 1)
                if max_edits == 2
                else lit(_NUM_SEGMENTS)
            ),
        )
        .withColumn("grown_i", explode_sequence(-length_tolerance, length_tolerance))
        .withColumn(
            "grown_j",
            (
                explode_sequence(-length_tolerance, length_tolerance)
                if max_edits == 2
                else lit(0)
            ),
        )
        .withColumns(offsets)
        .where((target_length >= 0) & expr("i_begin <= i_end AND j_begin <= j_end"))
        .select(
            "id",
            xxhash64("bucket", target_length, i, j, *unmasked).alias("bucket"),
            concat(
                slice_text("i_begin", "i_end"), slice_text("j_begin", "j_end")
            ).alias("ignored"),
        )
    )


def _find_hot_buckets(df: DataFrame, hot_threshold: int) -> DataFrame:
    return df.groupBy("bucket").count().where(col("count") > hot_threshold)


def _generate_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        probes.selectExpr("bucket", "id AS probe_id")
        .join(targets.selectExpr("bucket", "id AS target_id"), "bucket")
        .drop("bucket")
    )
