"""Small-file operations through the Hadoop FileSystem API, supporting HDFS and object stores."""

import re
from functools import lru_cache
from hashlib import sha256
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


@lru_cache(maxsize=1)
def _get_listing_helpers(context: SparkContext):
    jvm = context._jvm
    return (
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths,
        jvm.scala.Predef.genericWrapArray,
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def encode_path_segment(name: str) -> str:
    """Encode `name` as a single safe path segment. Distinct names get distinct segments."""
    sanitized = re.sub(r"[^A-Za-z0-9_-]", "-", name).lstrip("_")
    if name and sanitized == name:
        return name
    return f"{sanitized}-{sha256(name.encode()).hexdigest()[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`. Raise if the filesystem is unreachable."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as a single string, since each call into the JVM is a round trip.
    stat_to_paths, wrap_array = _get_listing_helpers(spark.sparkContext)
    paths = (
        wrap_array(stat_to_paths(fs.listStatus(hadoop_path))).mkString("\0").split("\0")
    )
    return sorted(path.rpartition("/")[2] for path in paths if path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a completed file or folder to its final path, never overwriting an existing one."""
    fs, target = _resolve_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_resolve_path(spark, temp_path)[1], target):
        raise OSError(f"could not publish {temp_path} as {path}")


class ManagedFolder:
    """A folder with a unique, random name under `parent`.

    All deletes go through this class, so the library can only remove folders that it created
    in the current process.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
