"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file; fail if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def move_folder(spark: SparkSession, source: str, destination: str) -> None:
    """Move a directory within one file system; fail if the destination already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(destination_path.getParent())
    if file_system.exists(destination_path) or not file_system.rename(
        source_path, destination_path
    ):
        raise OSError(f"Cannot move {source} to {destination}")


class ManagedFolder:
    """A uniquely named directory that this process owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent.rstrip('/')}/{purpose}-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
