"""SparkSession setup and helpers for storing intermediate results in a shared directory."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from filedocket.sinks.folder import Folder

Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SCRATCH_PROPERTY = "filedocket.scratch"

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write a few table partitions concurrently instead of sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming queries keep state for every key they have seen, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These only take effect if set before the session starts.
STARTUP_SETTINGS = {
    # Without this, checkpoints would accumulate in the shared directory for as long as a stream runs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying each recommended setting not already set by ``settings`` or the cluster."""
    builder = SparkSession.builder.appName("filedocket").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    existing_conf = spark.conf.getAll
    for name, value in RECOMMENDED_SETTINGS.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, which is shared by all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session may leave it unset, in which
    case it gets a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="filedocket-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_counts(
    df: DataFrame, conditions: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`checkpoint` and count the rows matching each condition in the same pass."""
    observation = Observation()
    metrics = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return checkpoint(df.observe(observation, *metrics)), observation.get


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but round-trip through Parquet so that Spark gets accurate size statistics.

    A checkpoint inherits its plan's size estimate, which is squared by each self-join in a loop. The
    result is read back in ``session``, which defaults to the session of ``df``.
    """
    spark = session or df.sparkSession
    base_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY) or get_shared_dir(
        spark
    )
    path = f"{base_dir}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything written by :func:`materialize` in this block, including its concurrent steps."""
    sc = spark.sparkContext
    shared_dir = Folder(spark, get_shared_dir(spark))
    scratch_name = shared_dir.new_name("scratch")
    outer_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, shared_dir.path_of(scratch_name))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, outer_scratch_dir)
        shared_dir.discard(scratch_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps in parallel threads, so the cluster does not idle while each finishes its last tasks."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
