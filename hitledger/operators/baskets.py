"""Market basket analysis of pages that hosts view together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    size,
)

from hitledger.functions import clock
from hitledger.operators.navigation import page_views
from hitledger.sources.scratch import materialize

_ITEM_POSITIONS = (1, 2, 3)


def frequent_page_sets(
    requests: DataFrame, min_baskets: int = 3, min_support: float = 0.002
) -> DataFrame:
    """Find frequent pairs and triples of pages, with their support and lift.

    A basket is the set of pages that one host viewed on one date. A frequent itemset can only
    contain frequent pages, so the others are pruned before baskets are collected. This limits
    every basket, even a proxy's, to the mean basket size divided by ``min_support``.
    """
    items = materialize(
        page_views(requests).select("host", clock.log_date(), "page").distinct()
    )
    total_baskets = items.select("host", "log_date").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    frequent_pages = materialize(
        items.groupBy("page").count().where(col("count") >= min_count)
    )
    baskets = (
        items.join(frequent_pages, "page", "left_semi")
        .groupBy("host", "log_date")
        .agg(collect_list("page").alias("pages"))
    )

    itemsets = _mine_frequent_itemsets(baskets, min_count).select(
        *(
            get("pages", position - 1).alias(f"page_{position}")
            for position in _ITEM_POSITIONS
        ),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )
    output_columns = itemsets.columns
    lift = col("support")
    for position in _ITEM_POSITIONS:
        itemsets = itemsets.join(
            frequent_pages.toDF(f"page_{position}", f"count_{position}"),
            f"page_{position}",
            "left",
        )
        lift /= coalesce(col(f"count_{position}") / total_baskets, lit(1.0))
    return itemsets.select(*output_columns, lift.alias("lift"))


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return sorted itemsets of two or three ``pages`` found in at least ``min_count`` baskets.

    Each basket is mined as a single-itemset sequence. PrefixSpan extends only frequent prefixes
    and, unlike FP-growth, supports a maximum pattern length, so it does not enumerate every
    subset when crawlers share a large basket.
    """
    sequences = materialize(baskets.select(array("pages").alias("sequence")))
    num_sequences = sequences.count()
    if num_sequences < min_count:
        return baskets.sparkSession.createDataFrame(
            [], "pages array<string>, baskets bigint"
        )
    # PrefixSpan's threshold is ceil(minSupport * num_sequences), which is exactly `min_count`.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / num_sequences,
        maxPatternLength=len(_ITEM_POSITIONS),
    )
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .select(
            array_sort(flatten("sequence")).alias("pages"), col("freq").alias("baskets")
        )
        .where(size("pages") > 1)
    )
