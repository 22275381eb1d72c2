"""Detect hot keys that would overload a task in a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

_BUCKETS_PER_PARTITION = 128
_MAX_BUCKETS = 1 << 17
# A bucket at this multiple of the mean row count fills one eighth of a shuffle partition.
_SKEW_FACTOR = 16


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate matching all rows with the most frequent values of ``key``.

    ``df`` is counted eagerly by hash bucket, so the collected counts stay small regardless of key
    cardinality. A key that shares a bucket with a hot key is also treated as hot.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)
    bucket = pmod(xxhash64(key), num_buckets)
    counts = dict(df.groupBy(bucket).count().collect())
    hot_threshold = _SKEW_FACTOR * sum(counts.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > hot_threshold]
    )
