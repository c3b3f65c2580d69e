"""Shared storage helpers for writing output and truncating lineage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset and get a temporary folder: on a cluster,
    files on one machine's disk would be out of the others' reach and be lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/duebook/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    The result has no lineage, survives executor loss and gives the optimizer accurate size
    statistics. It is deleted when the enclosing ``scratch_scope`` exits, or on application exit
    if there is no scope.
    """
    spark = rows.sparkSession
    scratch_dir = make_unique_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    file_system, path = _get_filesystem_and_path(spark, scratch_dir)
    if scope := _current_scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute())


@dataclass(frozen=True)
class StagedRows:
    """One of the two Parquet partition directories staged by ``written_apart``."""

    spark: SparkSession
    folder: str

    def publish(self, destination: str) -> None:
        """Move the files to the new directory ``destination``, then write the ``_SUCCESS`` marker."""
        file_system, staged_path = _get_filesystem_and_path(self.spark, self.folder)
        _, marker_path = _get_filesystem_and_path(self.spark, f"{destination}/_SUCCESS")
        destination_path = marker_path.getParent()
        file_system.mkdirs(destination_path.getParent())
        if not file_system.rename(staged_path, destination_path):
            raise OSError(f"could not move {self.folder} to {destination}")
        file_system.create(marker_path).close()


@contextmanager
def written_apart(
    rows: DataFrame, flag: str, parent: str
) -> Iterator[list[StagedRows]]:
    """Write ``rows`` partitioned by ``flag`` in one pass and yield the true and false partitions.

    Files are staged in a new directory under ``parent``. Unpublished files are deleted on exit.
    """
    spark = rows.sparkSession
    staging_dir = f"{parent}/_staged_{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, staging_dir)
    partitions = [
        StagedRows(spark, f"{staging_dir}/{flag}={value}")
        for value in ("true", "false")
    ]
    try:
        rows.write.partitionBy(flag).parquet(staging_dir)
        # Spark does not create a directory for an empty partition.
        for partition in partitions:
            file_system.mkdirs(_get_filesystem_and_path(spark, partition.folder)[1])
        yield partitions
    finally:
        file_system.delete(path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``base_dir`` that match the glob ``pattern``."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
    return sorted("/".join(full_path.split("/")[-depth:]) for full_path in matches)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
