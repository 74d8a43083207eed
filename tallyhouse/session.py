"""Spark session configuration, the shared working directory and concurrent action execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_ROWS_PER_GROUP_SETTING = "spark.tallyhouse.maxRowsPerGroup"
BUCKET_KEY_SETTING = "spark.tallyhouse.bucketKey"
DEFAULT_MAX_ROWS_PER_GROUP = 100_000
MAX_CONCURRENT_ACTIONS = 8

# Target input size of a small task, and the estimated ratio of shuffle size to Parquet size.
SMALL_TASK_BYTES = 8 * 2**20
SHUFFLE_EXPANSION_FACTOR = 4

# Runtime settings that the jobs rely on to handle skewed keys.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings for sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> list[str]:
    """Apply ``defaults`` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, isolating its temp views and later config changes."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def create_small_task_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone the session with small partitions, for stages that hold nearly every row in memory.

    Spark sizes tasks by compressed bytes, but narrow rows take about 20x that in a hash table or
    sort. In this session, larger inputs increase the task count rather than the task size.
    """
    session = clone_session(spark)
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        configured_partitions,
        SHUFFLE_EXPANSION_FACTOR * input_bytes // SMALL_TASK_BYTES,
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_TASK_BYTES)
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", SMALL_TASK_BYTES
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def estimate_small_task_partitions(spark: SparkSession, input_bytes: int) -> int | None:
    """Return the partition count that ``create_small_task_session`` would use.

    Use this when the result must stay in ``spark``. Returns None if one task per core is small
    enough, since adaptive query execution keeps that many partitions.
    """
    required_partitions = SHUFFLE_EXPANSION_FACTOR * input_bytes // SMALL_TASK_BYTES
    if required_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), required_partitions)


def has_enough_shuffle_partitions(spark: SparkSession, input_bytes: int) -> bool:
    """Return whether the estimated shuffle partition size is within ``SMALL_TASK_BYTES``."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return SHUFFLE_EXPANSION_FACTOR * input_bytes <= num_partitions * SMALL_TASK_BYTES


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_max_rows_per_group(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process in order."""
    return int(
        spark.conf.get(MAX_ROWS_PER_GROUP_SETTING, str(DEFAULT_MAX_ROWS_PER_GROUP))
    )


def get_bucket_key(spark: SparkSession) -> str | None:
    """Return the key by which the session's largest tables are evenly bucketed, if any."""
    return spark.conf.get(BUCKET_KEY_SETTING, None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet so that readers can prune columns and partitions."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool so that small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
