"""Recommend pages that a host has not viewed.

Visitors tend to revisit the same directories, and otherwise view globally popular pages. A
page's score for a host is a weighted sum of the two signals:

    loyalty x (the directory's share of the host's pages) x (the page's share of the directory)
        + (1 - loyalty) x (the page's share of the site)

where a page's shares are based on distinct viewers. Within a directory, the score increases with
popularity. A host's exact top-k pages are therefore among the most popular unseen pages of the
site and of the directories it has visited, so only those candidates need to be scored.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from hitledger.functions import clock, endpoints
from hitledger.operators.navigation import page_views
from hitledger.operators.ordered import running_total, with_ordered_scans
from hitledger.operators.ranking import top_k_per_group
from hitledger.operators.series import explode_range
from hitledger.operators.shares import grand_total, with_group_totals
from hitledger.sources.scratch import materialize

_GLOBAL_SCOPE = "*"
_NUM_SALT_BUCKETS = 4096


class PageRecommender:
    """Recommender trained on page views before ``cutoff`` and evaluated on the remaining views."""

    def __init__(
        self, requests: DataFrame, cutoff: datetime, k: int = 5, loyalty: float = 1 / 3
    ) -> None:
        views = page_views(requests)
        is_training = col("time") < clock.timestamp_literal(cutoff)
        self._k = k
        self._loyalty = loyalty
        self._later = views.where(~is_training).select("host", "page").distinct()
        self._candidates = materialize(
            _get_top_unseen_pages(views.where(is_training), k)
        )

    def recommendations(self) -> DataFrame:
        """Return the top ``k`` unseen pages per host as ``(host, position, page, score)``."""
        directory_score = when(
            col("scope") != _GLOBAL_SCOPE, col("interest") * col("scope_share")
        )
        score = self._loyalty * zeroifnull(directory_score) + (1 - self._loyalty) * col(
            "site_share"
        )
        scored = self._candidates.groupBy("host", "page").agg(
            F.max(score).alias("score")
        )
        top_pages = top_k_per_group(scored, ["host"], [desc("score"), "page"], self._k)
        return top_pages.select("host", "position", "page", "score")

    def baseline(self) -> DataFrame:
        """Return each host's top ``k`` unseen pages by viewer count as ``(host, page)``."""
        global_candidates = self._candidates.where(col("scope") == _GLOBAL_SCOPE)
        return top_k_per_group(global_candidates, ["host"], ["rank"], self._k).select(
            "host", "page"
        )

    def hits(self, recommendations: DataFrame) -> DataFrame:
        """Return one row counting the hosts with a holdout hit, for the model and the baseline."""
        predictions = recommendations.select(
            "host", "page", lit(True).alias("is_model")
        ).union(self.baseline().withColumn("is_model", lit(False)))
        return (
            predictions.join(self._later, ["host", "page"], "left_semi")
            .select("host", "is_model")
            .distinct()
            .agg(
                count_if("is_model").alias("hits"),
                count_if(~col("is_model")).alias("baseline_hits"),
            )
        )


def _get_top_unseen_pages(views: DataFrame, k: int) -> DataFrame:
    """Return at least the ``k`` most popular unseen pages in each scope a host has visited.

    A scope is a directory or the whole site. If a host has viewed n pages in a scope, the top
    n + ``k`` include ``k`` unseen pages, so the row count grows linearly with the views.
    """
    scopes = explode(array(lit(_GLOBAL_SCOPE), endpoints.directory("page"))).alias(
        "scope"
    )
    seen_pages = materialize(views.select("host", "page").distinct())
    viewer_counts = materialize(
        seen_pages.groupBy("page").agg(count("*").alias("viewers"))
    )

    site_share = (col("viewers") / grand_total(viewer_counts, "viewers")).alias(
        "site_share"
    )
    ranked = with_ordered_scans(
        viewer_counts.select("*", scopes, (-col("viewers")).alias("popular_first")),
        keys=["scope"],
        order=["popular_first", "page"],
        rank=running_total(lit(1)),
    )
    rankings = with_group_totals(
        ranked, "scope", "page", scope_viewers="viewers"
    ).select(
        "scope",
        "rank",
        "page",
        site_share,
        (col("viewers") / col("scope_viewers")).alias("scope_share"),
    )

    seen_counts = seen_pages.select("host", scopes).groupBy("host", "scope").count()
    # Every page belongs to two scopes, so a host's counts sum to twice its page count.
    interests = with_group_totals(
        seen_counts, "host", "scope", total="count"
    ).selectExpr("host", "scope", "count", "2 * count / total AS interest")
    # Every host needs the top ranks, which skews the join. Salt by host, and replicate each
    # ranking row once per salt bucket that needs it.
    salt = pmod(xxhash64("host"), _NUM_SALT_BUCKETS)
    ranks = explode_range(interests, "rank", lit(1), col("count") + k).drop("count")
    salted_ranks = materialize(ranks.withColumn("salt", salt))
    salted_keys = salted_ranks.select("scope", "rank", "salt").distinct()
    replicated_rankings = salted_keys.join(materialize(rankings), ["scope", "rank"])
    candidates = salted_ranks.join(replicated_rankings, ["scope", "rank", "salt"]).drop(
        "salt"
    )
    return candidates.join(seen_pages, ["host", "page"], "left_anti")
