"""File system helpers for job output. They use the Hadoop FileSystem API, so any Spark-supported storage works."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from closecast.execution import get_checkpoint_dir


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path for this run under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/closecast/{job}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """Return the path, size and modification time for a file ``uri`` from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    status = file_system.getFileStatus(hadoop_path)
    return hadoop_path.toString(), status.getLen(), status.getModificationTime()


def short_digest(*values: object) -> str:
    """Return a short hash of ``values`` for use in file and folder names."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``. The marker is an empty file, so it cannot be partially written."""
    touch(spark, f"{folder}/_FINISHED")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the completion marker written by ``mark_finished``."""
    return exists(spark, f"{folder}/_FINISHED")


def run_stage(spark: SparkSession, folder: str, fill: Callable[[str], object]) -> str:
    """Call ``fill(folder)`` unless a previous run completed the stage, and return the folder."""
    if not is_finished(spark, folder):
        fill(folder)
        mark_finished(spark, folder)
    return folder


def bind_run_parameters(spark: SparkSession, folder: str, *parameters: object) -> None:
    """Record a hash of the run parameters in ``folder``, so a restart cannot reuse stages built with different ones."""
    marker = f"_RUN-{short_digest(*parameters)}"
    if any(
        name.startswith("_RUN-") and name != marker
        for name in list_child_names(spark, folder)
    ):
        raise ValueError(
            f"{folder} holds a run with other parameters: choose a new folder"
        )
    touch(spark, f"{folder}/{marker}")
