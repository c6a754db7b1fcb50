"""Working folders under the cluster's shared ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clicktally.sources.folders import Folder, ManagedFolder
from clicktally.sources.tables import write_table


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktally-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    folder = Folder(spark, _get_shared_root(spark)) / f"clicktally-{uuid4().hex}"
    folder.create()
    ManagedFolder(folder).remove_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to shared storage, so it survives executor loss and has a known size."""
    return write_table(df, f"{create_workspace(df.sparkSession)}/rows")


def iterate_until(
    df: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step_fn`` until the ``until`` predicate holds, materializing each result and then deleting the previous one."""
    workspace = ManagedFolder(
        Folder(df.sparkSession, create_workspace(df.sparkSession))
    )
    iteration = 0
    df = write_table(df, (workspace / "step-0").folder.path)
    while not until(df):
        df = write_table(step_fn(df), (workspace / f"step-{iteration + 1}").folder.path)
        (workspace / f"step-{iteration}").remove()
        iteration += 1
    return df
