"""Run streaming queries that commit each micro-batch to a store exactly once."""

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import apply_defaults, is_local
from tallyhouse.sources.files import scratch_folder
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Progress = dict[str, int]

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, deduplication and compaction settings for a stream.

    Without a trigger ``interval``, such as "1 minute", the stream processes available data and stops.
    Deduplication state is kept indefinitely unless ``forget_after`` sets a TTL, such as "30 days",
    which is only safe if the feed never redelivers a row later than that. A table's most recent
    folders are compacted once it has more than ``max_folders``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    forget_after: str | None = None
    max_folders: int = 100


class Stream:
    """A named stream that reads new files under ``data_dir`` and writes to ``shop``.

    The checkpoint is kept inside the store, and every commit records its micro-batch ID. Committed
    batches that Spark replays after a restart are detected by that ID and skipped.
    """

    def __init__(self, name: str, shop: Shop, data_dir: str, config: Pace) -> None:
        self._name = name
        self._shop = shop
        self._data_dir = data_dir
        self._pace = config

    def read(self, table: str) -> DataFrame:
        """Stream ``<table>.parquet``, a single file or a growing folder, using its declared schema."""
        source = Shop(self._shop.spark, self._data_dir)
        if table in source.written_tables():
            raise ValueError(
                f"Commits to {table} in {self._data_dir} are not a feed of files."
            )
        if source.plain_folder_of(table) is None:
            raise FileNotFoundError(
                f"There is no {table}.parquet in {self._data_dir} to follow."
            )
        return self._files(source.plain_folder_of(table), table)

    def _files(self, folder: str, table: str) -> DataFrame:
        reader = self._shop.spark.readStream.schema(SCHEMAS[table])
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # The braces make the path a glob, which unlike a literal path can refer to a single file.
        return reader.parquet(f"{folder}/{{{table}.parquet}}")

    def once(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate ``df`` by ``key``. Any watermark uses processing time, so no row is dropped as late."""
        if self._pace.forget_after is None:
            return df.dropDuplicates([key])
        timestamped_df = df.withColumn("arrived_at", current_timestamp())
        watermarked_df = timestamped_df.withWatermark(
            "arrived_at", self._pace.forget_after
        )
        return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("arrived_at")

    def has_started(self) -> bool:
        """Return whether this stream has committed a batch to the store."""
        return self._shop.last_batch(self._name) >= 0

    def run(
        self, df: DataFrame, build_writes: Callable[[DataFrame], Iterable[Write]]
    ) -> None:
        """Commit the writes for each micro-batch of ``df`` until the query terminates."""
        commit = self._shop.commit
        self._for_each(
            df,
            lambda batch_df, progress: commit(build_writes(batch_df), progress),
            self._name,
        )

    def _for_each(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, Progress], None],
        checkpoint_name: str,
    ) -> None:
        shop = self._shop

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch exactly once, as stateful operators require, then read it back in
            # the store's session, where joins can use adaptive execution and the batch's size.
            with scratch_folder(shop.spark) as folder:
                batch_df.write.parquet(folder)
                if batch_id > shop.last_batch(checkpoint_name):
                    materialized_df = shop.spark.read.schema(batch_df.schema).parquet(
                        folder
                    )
                    process_batch(materialized_df, {checkpoint_name: batch_id})
            shop.merge_recent(self._pace.max_folders)

        interval = self._pace.interval
        query = _start(
            shop.spark,
            df.writeStream.foreachBatch(commit_batch)
            .option("checkpointLocation", f"{shop.root}/_checkpoints/{checkpoint_name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            ),
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the RocksDB state store, unless the caller configured another provider.

    A query copies the session configuration at startup, so the defaults are only set temporarily.
    Adaptive execution cannot coalesce state partitions, so local mode uses one partition per core.
    """
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK:
        applied_keys = apply_defaults(spark, defaults)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
