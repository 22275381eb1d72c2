"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is hashed to a key. The key's leading bits select a directory slot, which points to a
bucket. A bucket that overflows is split on the next bit, doubling the directory if no other
bucket uses that bit yet. Each bucket therefore covers a key range and is processed by one task.
That task compares texts with the same key byte for byte and resolves collisions by chaining, so
correctness does not depend on the hash being collision-free.

    <folder>/directory/              slot, bucket, local_depth, depth, hash_bits
    <folder>/entries/bucket=<slot>/  key, chain_length, text, text_sha256, keep_id, group_size

The implementation uses only the DataFrame API and shuffles the texts once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from hitledger.llm.corpus import (
    select_documents,
    repeat_rows,
    text_sha256,
    text_or_empty,
)
from hitledger.sources.scratch import materialize, temporary_folder, staged

# The directory is broadcast, so limit it to about a million small rows. Buckets that
# still overflow at this depth are allowed to exceed their capacity.
MAX_DEPTH = 20

_KEY_BITS = 63
# A bucket always fits this many texts of any size, since splitting cannot shrink a single text.
_MIN_ENTRIES = 8
_ENTRY_SCHEMA = (
    "key bigint, chain_length bigint, text string, text_sha256 string, "
    "keep_id bigint, group_size bigint, bucket int"
)
_GROUP_COLUMNS = ("keep_id", "group_size", "text_sha256")


@dataclass(frozen=True)
class IndexSettings:
    """Bucket capacity in bytes of distinct text, and the number of hash bits per key."""

    bucket_bytes: int = 32 * 1024 * 1024
    hash_bits: int = _KEY_BITS


def find_exact_duplicates(
    docs: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows with byte-identical text form a duplicate group, with null treated as an empty string.
    ``keep_id`` is the group's largest ``doc_id`` and is null only if all its ids are null.
    Exactly one row per group is marked ``kept``, even if that row is itself duplicated.
    """
    with temporary_folder(docs.sparkSession, "index") as folder:
        groups = TextIndex.build(docs, folder, settings).groups_of_indexed(docs)
        row_counts = groups.groupBy("doc_id", *_GROUP_COLUMNS).agg(
            count("*").alias("rows")
        )
        is_kept = (col("doc_id").eqNullSafe(col("keep_id")) & (col("copy") == 0)).alias(
            "kept"
        )
        rows = repeat_rows(row_counts, "rows")
        return materialize(
            rows.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def drop_exact_duplicates(
    docs: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Deduplicate ``docs`` using ``find_exact_duplicates``, preserving all columns."""
    return select_documents(docs, find_exact_duplicates(docs, settings).where("kept"))


class TextIndex:
    """A hash index of the distinct texts in a corpus, written to ``folder`` by ``build``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.directory = spark.read.parquet(f"{folder}/directory")
        self.depth, self._hash_bits = self.directory.select(
            "depth", "hash_bits"
        ).first()
        self._spark = spark
        self._entries_folder = f"{folder}/entries"

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        settings: IndexSettings = IndexSettings(),
        base: "TextIndex | None" = None,
    ) -> "TextIndex":
        """Index ``docs`` and any ``base`` entries. ``folder`` must not already contain an index."""
        spark = docs.sparkSession
        rows = docs.select(
            text_or_empty().alias("text"),
            col("doc_id").cast("bigint").alias("keep_id"),
            lit(1).cast("bigint").alias("group_size"),
        )
        if base is not None:
            rows = rows.unionByName(base.entries.select(*rows.columns))
        rows = rows.withColumn("key", _hash_key(settings.hash_bits))
        row_bytes = octet_length("text") + lit(64).cast("bigint")
        sizes = rows.groupBy("key").agg(
            F.max(row_bytes).alias("once"), F.sum(row_bytes).alias("in_all")
        )
        with staged(spark, sizes) as sizes:
            directory = _build_hash_directory(sizes, settings.bucket_bytes)
            directory = directory.withColumn("hash_bits", lit(settings.hash_bits))
            directory.write.parquet(f"{folder}/directory")
            index = cls(spark, folder)
            hot_keys = sizes.where(
                col("in_all") - col("once") > settings.bucket_bytes // 16
            )
            index._store(
                _preaggregate_hot_keys(rows, materialize(hot_keys.select("key")))
            )
        return index

    @property
    def entries(self) -> DataFrame:
        """One row per distinct text. ``chain_length`` is the number of texts sharing its key."""
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._entries_folder)

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its text's ``keep_id`` and ``group_size``, null if unmatched.

        Only the buckets that the input texts hash to are read.
        """
        probes = self._routed(self._probes(docs))
        probe_buckets = broadcast(probes.select("bucket").distinct())
        entries = self.entries.join(probe_buckets, "bucket", "left_semi")
        joined = probes.join(entries, ["key", "text"], "left")
        return joined.select("doc_id", "keep_id", "group_size")

    def groups_of_indexed(self, docs: DataFrame) -> DataFrame:
        """Return the ``look_up`` columns plus ``text_sha256`` for rows already in this index.

        The texts were compared at build time, so a key with a chain length of 1 uniquely
        identifies its text. Only rows with hash collisions need their text compared again.
        """
        probes = self._probes(docs)
        collision_free = self.entries.where("chain_length = 1").select(
            "key", *_GROUP_COLUMNS
        )
        groups = probes.join(collision_free, "key").select("doc_id", *_GROUP_COLUMNS)
        collisions = materialize(self.entries.where("chain_length > 1"))
        if collisions.isEmpty():
            return groups
        return groups.union(
            probes.join(collisions, ["key", "text"]).select("doc_id", *_GROUP_COLUMNS)
        )

    def _probes(self, docs: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        return texts.withColumn("key", _hash_key(self._hash_bits))

    def _routed(self, rows: DataFrame) -> DataFrame:
        slots = rows.withColumn("slot", shiftright("key", _KEY_BITS - self.depth))
        return slots.join(
            broadcast(self.directory.select("slot", "bucket")), "slot"
        ).drop("slot")

    def _store(self, rows: DataFrame) -> None:
        partitioned = self._routed(rows).repartitionById(1 << self.depth, "bucket")
        chain_length = count("*").over(Window.partitionBy("bucket", "key"))
        entries = _merged(partitioned, "bucket", "key", "text").withColumn(
            "chain_length", chain_length
        )
        entries = entries.withColumn("text_sha256", text_sha256())
        entries.write.partitionBy("bucket").parquet(self._entries_folder)


def _hash_key(hash_bits: int) -> Column:
    """Build a non-negative key from the leading ``hash_bits`` bits of the text's hash."""
    leading_bits = shiftrightunsigned(xxhash64("text"), 64 - hash_bits)
    return shiftleft(leading_bits, _KEY_BITS - hash_bits)


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _preaggregate_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Pre-aggregate hot keys to reduce skew, since bucket splits cannot separate duplicates."""
    if hot_keys.isEmpty():
        return rows
    aggregated = _merged(rows.join(hot_keys, "key", "left_semi"), "key", "text")
    return rows.join(hot_keys, "key", "left_anti").unionByName(aggregated)


def _build_hash_directory(sizes: DataFrame, bucket_bytes: int) -> DataFrame:
    """Build the hash directory by splitting buckets until they fit or reach ``MAX_DEPTH``.

    Each bucket covers a key prefix and is identified by its first slot. Byte totals for all
    prefixes are computed in one pass, so splitting does not rescan the texts.
    """
    prefix = (
        expr(f"shiftright(key, {_KEY_BITS} - local_depth)").cast("int").alias("prefix")
    )
    oversized = materialize(
        sizes.groupBy(
            col("key").bitwiseAND(-1 << _KEY_BITS - MAX_DEPTH + 1).alias("key")
        )
        .agg(F.sum(least("once", lit(bucket_bytes // _MIN_ENTRIES))).alias("bytes"))
        .withColumn("local_depth", explode(lit(list(range(MAX_DEPTH)))))
        .groupBy("local_depth", prefix)
        .agg(F.sum("bytes").alias("bytes"))
        .where(col("bytes") > bucket_bytes)
        .drop("bytes")
    )
    # Each split at the current global depth doubles the directory.
    global_depth = oversized.agg(F.max("local_depth") + 1).first()[0] or 0
    root = sizes.sparkSession.range(1).selectExpr("0 AS local_depth", "0 AS prefix")
    children = oversized.selectExpr(
        "local_depth + 1", "explode(array(2 * prefix, 2 * prefix + 1))"
    )
    return (
        root.union(children)
        .join(oversized, ["local_depth", "prefix"], "left_anti")
        .selectExpr(
            "local_depth",
            "prefix",
            f"shiftleft(1, {global_depth} - local_depth) AS slots",
        )
        .selectExpr(
            "explode(sequence(prefix * slots, (prefix + 1) * slots - 1)) AS slot",
            "prefix * slots AS bucket",
            "local_depth",
            f"{global_depth} AS depth",
        )
    )
