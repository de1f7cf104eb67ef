"""Spark session setup, shared scratch storage, checkpointing and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

BROADCAST_ROWS = 100_000
# Maximum size of a broadcast Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 18

# Without this, Spark keeps a finished action's shuffle files until the driver runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Streams never drop late data, so state grows with the input. It is stored on disk, with one cache per executor.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("setsearch").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Size estimates ignore rows added by explode, so unhinted broadcasts rely on runtime statistics only.
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Apply report row limits before the shuffle, and write sets to their partitions without a sort.
            "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
            "spark.sql.maxConcurrentOutputFileWriters": "64",
            **ROCKSDB_STATE_CONF,
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings``, without affecting concurrent jobs in the original session."""
    # Application-level configs cannot be set on a session, so the clone gets the shared directory via the SparkContext.
    get_shared_dir(spark)
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def with_session_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``rows`` to an isolated clone of its session with ``settings`` applied."""
    return _bind_to_session(rows, clone_session(rows.sparkSession, settings))


def _bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``rows`` to ``spark``. A union uses the session of its left side, which is empty here and optimized away."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    ]
    return spark.range(1).select(*columns).limit(0).union(rows)


def releasing_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete shuffle files after each step, so that disk usage does not accumulate across steps."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        return _bind_to_session(
            job(clone_session(spark, SHUFFLE_CLEANUP_CONF), *args, **kwargs), spark
        )

    return wrapper


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, overlapping planning with execution, and return their results."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as executor:
        inherit_job_group = inheritable_thread_target(SparkSession.active())
        futures = [executor.submit(inherit_job_group(action)) for action in actions[1:]]
        return [actions[0](), *(future.result() for future in futures)]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="setsearch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/setsearch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating the lineage. The data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """:func:`materialize` a large DataFrame and delete its shuffle files, at the cost of creating an extra session."""
    return _bind_to_session(
        materialize(with_session_settings(rows, SHUFFLE_CLEANUP_CONF)),
        rows.sparkSession,
    )


def carry_over(rows: DataFrame) -> DataFrame:
    """Write a loop iteration's result to Parquet in the shared directory and read it back for the next iteration.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen iterations the estimate
    has millions of digits and planning stalls. Reading from files resets it to the actual size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast the DataFrame if it has at most ``limit`` rows; otherwise materialize it for a shuffle join."""
    head = rows.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return materialize(rows)
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to those that may match ``keys``, without shuffling them.

    Only a bounded-size Bloom filter is broadcast, so ``keys`` itself may be too large to broadcast. False positives
    are possible, so an exact join must follow.
    """
    types = dict(rows.dtypes)
    hash_sql = f"xxhash64({', '.join(f'CAST({name} AS {types[name]})' for name in keys.columns)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {BLOOM_FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by the join keys ``on``, allowing skewed keys to be split across tasks.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle. An aggregate would be
    joined in the stage that computes it, so it is rebalanced first.
    """
    return rows.join(summary.hint("rebalance"), list(on), how)


def spread(rows: DataFrame, *keys: str | Column, tasks: float = 0) -> DataFrame:
    """Repartition by ``keys`` across all cores, into at least ``tasks`` partitions, before compute-heavy work.

    The partition count is explicit because adaptive execution sizes partitions by bytes and would coalesce these.
    """
    return rows.repartition(max(get_task_count(rows.sparkSession), int(tasks)), *keys)


def get_task_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, clamped to at least one per core and, locally, at most two."""
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), num_cores)
    return min(num_partitions, 2 * num_cores) if _is_local(spark) else num_partitions


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
