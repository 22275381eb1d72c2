"""Helpers for running vectorised code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hitledger.llm.arrays import find_run_starts
from hitledger.llm.corpus import text_or_empty
from hitledger.settings import overridden

# Intermediate arrays are many times larger than the input text, so process batches in slices.
SLICE_BYTES = 2 * 1024 * 1024

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def low_footprint_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that uses small Arrow batches and deletes shuffle files after each action.

    Intended for steps that materialize their result and so never reread the shuffle files.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return overridden(spark, settings)


def slice_by_size(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(end_offsets // SLICE_BYTES), len(texts)]
        )
    ]


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices based on the byte size of its ``text`` column."""
    return (batch[rows] for batch in batches for rows in slice_by_size(batch["text"]))


def apply_to_text(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF, treating null text as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in slice_by_size(texts)])

    return arrow_udf(apply, return_type)(text_or_empty())


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``func`` over record batch slices of ``docs``, treating null text as empty."""
    return docs.withColumn("text", text_or_empty()).mapInArrow(
        lambda batches: map(func, split_batches(batches)), schema
    )
