"""Publish model scores together with their quality metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from hitledger.sources.store import Store, Table

log = logging.getLogger(__name__)


def publish_scores(
    store: Store,
    name: str,
    scores: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write ``scores`` and the single row of metrics that ``evaluate`` computes from them.

    Metrics are also logged and can be read with ``read_quality_metrics``. Returns the stored scores.
    """
    table = Table(name, scores.schema.toNullable().toDDL())
    with store.change() as tables:
        tables.replace(table, scores)
        stored_scores = tables.read(table)
        metrics = evaluate(stored_scores).unpivot([], None, "metric", "value")
        tables.replace(
            _quality_table(name), metrics.selectExpr("metric", "double(value) AS value")
        )
    if log.isEnabledFor(logging.INFO):
        log.info("Quality of %s: %s", name, read_quality_metrics(store, name))
    return stored_scores


def read_quality_metrics(store: Store, name: str) -> dict[str, float | None]:
    """Return the quality metrics published with the scores table ``name``."""
    return dict(store.read(_quality_table(name)).collect())


def _quality_table(name: str) -> Table:
    return Table(f"{name}_quality", "metric string, value double")
