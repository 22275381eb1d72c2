"""Base class for feed jobs: query startup, exactly-once batch writes and replay."""

import inspect
import json
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, pmod, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from hitledger.functions import clock
from hitledger.operators.series import with_time_partition
from hitledger.settings import overridden
from hitledger.sources.folders import Folder
from hitledger.sources.scratch import create_scratch_folder, staged
from hitledger.sources.store import Snapshot, Store, Table
from hitledger.sources.tables import SCHEMAS
from hitledger.streaming.feed import Feed, is_behind_watermark

# State grows with traffic, so it is kept on disk. Tracking its row count costs a read per write.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Long-running jobs upload only state changelogs. A short run would have to replay them all.
_LIVE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# Evict expired state in the next run's first batch instead of an extra no-data micro-batch.
_CATCH_UP_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Target messages per core in a replay batch, and therefore held in state at once.
_REPLAY_ROWS_PER_CORE = 5_000_000


class FeedJob(ABC):
    """A streaming query that incrementally updates the tables in its own store.

    The number of state partitions is fixed by the session's shuffle partitions on the first run.
    For a feed with ``max_disorder``, ``OVERDUE`` holds messages that arrived behind the watermark.
    They are not counted: each either violated ``max_disorder`` or duplicates a counted message.
    """

    OVERDUE = Table("overdue_messages", SCHEMAS["log_feed"])

    output_mode = "update"
    # Whether the job expects messages to arrive in shipping order.
    expects_order = False

    def __init__(self, feed: Feed, store: Store) -> None:
        self.feed = feed
        self.store = store
        self.checkpoint = f"{store.path}/checkpoint"

    @abstractmethod
    def changes(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the stream of rows to store."""

    @abstractmethod
    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        """Apply one micro-batch of ``changes`` to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all messages processed so far."""

    def timed_messages(self, messages: DataFrame) -> DataFrame:
        """Return the relevant messages with a ``time`` column to compare with the watermark."""
        return messages.withColumn("time", col("shipped_at"))

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the streaming query in the background, resuming from the last checkpoint."""
        return self._start(_LIVE_CONF, processingTime=every)

    def catch_up(self) -> None:
        """Process all messages that have arrived since the last run, then stop."""
        self._start(_CATCH_UP_CONF, availableNow=True).awaitTermination()

    @classmethod
    def replay(
        cls,
        messages: DataFrame,
        min_batches: int = 3,
        batch_number: Column | None = None,
        **arguments,
    ) -> DataFrame:
        """Run the job over recorded messages, restarting it for each batch, and return its result.

        Batches follow shipping order unless ``batch_number`` assigns each message to one of
        ``min_batches`` zero-indexed batches. The ordering guarantee is set only for jobs with
        ``expects_order``, and an error is raised if the batches violate it.
        """
        spark = messages.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        num_batches = min_batches
        if batch_number is None:
            num_batches = max(
                num_batches, messages.count() // (num_cores * _REPLAY_ROWS_PER_CORE)
            )
            partitioned = with_time_partition(messages, "shipped_at", num_batches)
        else:
            partitioned = messages.withColumn(
                "part", pmod(zeroifnull(batch_number), num_batches)
            )
        staging_dir = Folder(spark, create_scratch_folder(spark, "replay"))
        partitioned.write.mode("append").partitionBy("part").parquet(staging_dir.path)

        feed = Feed(
            create_scratch_folder(spark, "feed"),
            max_disorder=0 if cls.expects_order else None,
        )
        job = cls(feed, Store.temporary(spark), **arguments)
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_cores)}):
            for batch_index in range(num_batches):
                for batch_dir in staging_dir.matching(f"part={batch_index}"):
                    staging_dir.move(batch_dir, feed.folder)
                    job.catch_up()
        if job.store.snapshot().folders(cls.OVERDUE):
            raise ValueError(
                f"{cls.__name__} needs the messages in the order of shipping"
            )
        return job.result()

    @cached_property
    def _stream(self) -> DataFrame:
        messages = self.feed.read(self.store.spark)
        changes = self.changes(messages).select(struct("*").alias("change"))
        if self.feed.max_disorder is None:
            return changes
        # Stateful operators silently drop late rows, so add a branch that bypasses them.
        passthrough = self.timed_messages(messages).select(
            struct(*self.OVERDUE.columns).alias("message"),
            clock.to_epoch_seconds().alias("second"),
        )
        return changes.unionByName(passthrough, allowMissingColumns=True)

    def _start(self, conf: dict[str, str], **trigger_options) -> StreamingQuery:
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
        )
        with overridden(self.store.spark, _ROCKSDB_STATE_CONF | conf):
            return writer.start()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_change = isnotnull("change")
        if self.feed.max_disorder is not None:
            batch = batch.where(
                is_change
                | is_behind_watermark(col("second"), self._watermark(batch_id))
            )
        # Staging runs the stateful operators exactly once. Spark needs this to advance its own
        # state, even when an already committed batch is replayed after a restart.
        with staged(
            self.store.spark, batch
        ) as staged_df, self.store.change() as tables:
            change_count, overdue_count = staged_df.agg(
                count_if(is_change), count_if(~is_change)
            ).first()
            if not (change_count or overdue_count) or not tables.claim(
                type(self).__name__, batch_id
            ):
                return
            if change_count:
                self.apply(tables, staged_df.where(is_change).select("change.*"))
            if overdue_count:
                tables.append(
                    self.OVERDUE,
                    staged_df.where(~is_change).select("message.*").distinct(),
                )
            for _, table in inspect.getmembers(
                type(self), lambda member: isinstance(member, Table)
            ):
                tables.compact_tiers(table)

    def _watermark(self, batch_id: int) -> int:
        """Read a batch's late-row watermark, in ms, from the previous batch's offset log."""
        if not batch_id:
            return 0
        offset_log = Folder(self.store.spark, self.checkpoint).read_text(
            f"offsets/{batch_id - 1}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
