"""Read and write text log files, usually gzipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from hitledger.settings import overridden

# Logs compress about 10:1, so this gives a typical partition size after decompression.
COMPRESSED_BYTES_PER_TASK = 16 * 1024 * 1024

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def scan_log_lines(
    spark: SparkSession, folder: str, pattern: str = "*.gz"
) -> DataFrame:
    """Recursively read files in ``folder`` matching ``pattern``, one ``value`` row per line.

    Files are decompressed according to their extension.
    """
    return _load_files(spark, folder, pattern, "text")


def list_log_files(
    spark: SparkSession, folder: str, pattern: str = "*.gz"
) -> DataFrame:
    """Return the ``source_id`` (path hash) and ``length`` of each matching file."""
    return _load_files(spark, folder, pattern, "binaryFile").select(
        _source_id(), "length"
    )


def scan_for_parsing(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.gz",
    files: DataFrame | None = None,
) -> DataFrame:
    """Read log lines with their ``source_id``, repartitioning large files to avoid stragglers.

    Gzip is not splittable, so a single task must decompress each file. Parsing takes several
    times longer but can run in parallel. Lines from files larger than twice the average bytes
    per core are therefore repartitioned; all others are parsed without a shuffle.

    Pass an existing ``list_log_files`` result as ``files`` to reuse it.
    """
    if files is None:
        files = list_log_files(spark, folder, pattern)
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes, max_file_bytes = files.agg(F.sum("length"), F.max("length")).first()
    lines = scan_log_lines(spark, folder, pattern)
    columns = ("value", _source_id())
    if not total_bytes or max_file_bytes <= (
        size_threshold := 2 * total_bytes // num_cores
    ):
        return lines.select(*columns)
    oversized_bytes = (
        files.where(col("length") > size_threshold).agg(F.sum("length")).first()[0]
    )
    num_partitions = max(num_cores, oversized_bytes // COMPRESSED_BYTES_PER_TASK)
    # File size predicates are applied during file listing, so each file is read only once.
    is_oversized = col("_metadata.file_size") > size_threshold
    repartitioned_lines = (
        lines.where(is_oversized).select(*columns).repartition(num_partitions)
    )
    return lines.where(~is_oversized).select(*columns).union(repartitioned_lines)


def write_log_files(
    lines: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Append the non-null lines to ``folder`` as gzip files.

    If ``partition_by`` is set, partition the output by that column with one file per partition.
    Partitions too large for a single task are split across several files.
    """
    lines = lines.where(col("value").isNotNull())
    if partition_by:
        rebalanced_lines = lines.select(partition_by, "value").hint(
            "rebalance", partition_by
        )
        writer = rebalanced_lines.write.partitionBy(partition_by)
    else:
        writer = lines.select("value").write
    writer.mode("append").text(folder, compression="gzip")


def _load_files(
    spark: SparkSession, folder: str, pattern: str, file_format: str
) -> DataFrame:
    """Load files, defaulting to one listing task per core (far cheaper than one per subfolder)."""
    tasks = spark.conf.get(
        _LISTING_PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    with overridden(spark, {_LISTING_PARALLELISM_SETTING: tasks}):
        reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        return reader.load(folder, format=file_format)


def _source_id() -> Column:
    return xxhash64("_metadata.file_path").alias("source_id")
