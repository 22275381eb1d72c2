"""Redirect suggestions for mistyped paths."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from hitledger.functions import endpoints
from hitledger.functions import requests as R
from hitledger.operators.ranking import arg_max
from hitledger.operators.similarity import edit_distance_join
from hitledger.sources.scratch import materialize


def not_found_suggestions(requests: DataFrame) -> DataFrame:
    """Suggest the closest served path for each path that has 404s and was never served.

    The suggestion is null if no served path is within an edit distance of two. Ties go to the
    most frequently served path.
    """
    paths = materialize(
        requests.where(R.status_in(R.OK, R.NOT_FOUND))
        .groupBy(endpoints.path().alias("path"))
        .agg(count_if(R.status_in(R.OK)).alias("served"), R.not_found_count())
        .where(col("path") != "")
    )
    missing = paths.where(col("served") == 0).select("path", "not_found")
    served = paths.where(col("served") > 0).select(
        col("path").alias("target"), "served"
    )

    def find_best_matches(max_edits: int, unmatched: DataFrame) -> DataFrame:
        return (
            edit_distance_join(
                unmatched.select("path"), served.select("target"), max_edits
            )
            .join(served, "target")
            .groupBy(col("probe").alias("path"))
            .agg(
                arg_max("target", "served").alias("suggestion"),
                lit(max_edits).alias("distance"),
            )
        )

    # Match at distance 1 first, so paths with many neighbors skip the much larger distance-2 join.
    one_edit_matches = materialize(find_best_matches(1, missing))
    two_edit_matches = find_best_matches(
        2, missing.join(one_edit_matches, "path", "left_anti")
    )
    return missing.join(one_edit_matches.unionByName(two_edit_matches), "path", "left")
