"""Evaluation metrics shared across models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from hitledger.operators.ordered import running_total, with_ordered_scans
from hitledger.sources.scratch import materialize


def evaluate_roc_auc(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the exact ``roc_auc``.

    ROC AUC is the probability that a positive scores above a negative, with ties counting as
    half. It is null unless both classes are present.
    """
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = scored.groupBy(score_col).agg(
        count_if(col(label_col)).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked = with_ordered_scans(
        materialize(counts_by_score),
        [],
        [score_col],
        not_above=running_total(negatives),
    )
    u_statistic = F.sum(positives * (col("not_above") - negatives / 2))
    return ranked.agg(
        zeroifnull(F.sum(positives)).alias("positives"),
        zeroifnull(F.sum(negatives)).alias("negatives"),
        try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )
