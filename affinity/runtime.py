"""Utilities for shared scratch storage, checkpointing, task sizing and concurrent Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.vectors import literal

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Beyond this many shuffle partitions, the overhead outweighs the benefit.
MAX_TASKS = 200_000


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="affinity-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/affinity/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` with ``materialize`` and immediately delete the shuffle files used to compute it.

    Otherwise they remain until the next JVM garbage collection, which may be many steps later.
    """
    frame_copy = frame.select("*")
    checkpointed = materialize(frame_copy)
    frame_copy.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


class IterationCheckpointer:
    """Checkpoints the results of a loop in which each result is needed only by the next iteration."""

    def __init__(self) -> None:
        self._passing: str | None = None

    def store(self, frame: DataFrame, keep: bool = False) -> DataFrame:
        """Checkpoint with ``materialize_and_release``. Unless ``keep``, it is deleted once the next one completes."""
        spark = frame.sparkSession
        checkpointed = materialize_and_release(frame)
        if self._passing:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._passing)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._passing = (
            None
            if keep
            else checkpointed._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python tasks that ``createDataFrame`` starts."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal(rows, f"array<struct<{schema}>>"))
    )


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, the number of tasks needed to fully use the cluster."""
    return spark.sparkContext.defaultParallelism


def task_count(total_work: int, work_per_task: int) -> int:
    """Return the number of tasks needed for ``total_work``, clamped between 1 and ``MAX_TASKS``."""
    return min(max(math.ceil(total_work / work_per_task), 1), MAX_TASKS)


def repartition_for_explode(frame: DataFrame, output_rows: int) -> DataFrame:
    """Repartition ``frame``, if needed, for an explode that produces ``output_rows`` rows in total.

    Spark sizes tasks by their input, which does not account for the rows that an explode generates.
    """
    num_tasks = task_count(output_rows, limits.COPIED_ROWS.of(frame.sparkSession))
    return (
        frame.repartition(max(num_tasks, core_count(frame.sparkSession)))
        if num_tasks > 1
        else frame
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
