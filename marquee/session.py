"""Session configuration, checkpointing and helpers for running Spark actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import HadoopFileSystem

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Streams checkpoint in every micro-batch, so Spark has to clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans. These two settings let Spark reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "marquee", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration, extended or overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marquee-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and delete the upstream shuffle files, which would otherwise remain until garbage collection."""
    checkpointed = reliable_checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


class CheckpointScope:
    """Tracks intermediate checkpoints and deletes them on `release` or at the end of a `with` block."""

    def __init__(self):
        self._made: list[tuple[HadoopFileSystem, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` to a new directory. The result is readable until `release` is called."""
        checkpointed = checkpoint_and_clean_shuffle(rows)
        path = (
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._made.append((HadoopFileSystem(rows.sparkSession, path), path))
        return checkpointed

    def release(self) -> None:
        """Delete the checkpoint directories that `keep` has created so far."""
        while self._made:
            fs, path = self._made.pop()
            fs.remove(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
