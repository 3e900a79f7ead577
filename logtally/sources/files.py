"""File and folder utilities for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``."""
    return f"{_get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary work folder and delete it on exit."""
    folder = new_work_folder(spark, label)
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a folder's entry names in descending order, or nothing if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return
    # Sort in the JVM, since fetching each name takes several Py4J calls.
    statuses, jvm = fs.listStatus(path), spark._jvm
    entries = spark.sparkContext._gateway.new_array(jvm.Object, len(statuses))
    jvm.System.arraycopy(statuses, 0, entries, 0, len(entries))
    getattr(jvm, "java.util.Arrays").sort(entries)
    for entry in reversed(entries):
        yield entry.getPath().getName()


def get_max_name(spark: SparkSession, folder: str) -> str | None:
    """Return the lexicographically last name in a folder, or None if it is empty or missing."""
    return next(list_names_descending(spark, folder), None)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing file rather than a folder."""
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file. Raise if it already exists."""
    fs, path = _resolve_path(spark, file)
    fs.create(path, False).close()


def try_create_marker(spark: SparkSession, file: str) -> bool:
    """Create an empty marker file. Return False if it exists, e.g. from a concurrent writer."""
    try:
        create_marker(spark, file)
    except Py4JJavaError:
        if not exists(spark, file):
            raise
        return False
    return True


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file atomically."""
    temp_file = f"{file.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, temp_file)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_file, file)


def find_first_match(spark: SparkSession, folder: str, pattern: str) -> str:
    """Return the name of the first listed file in a folder that matches a glob pattern."""
    fs, path = _resolve_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.listStatus(path, glob_filter)[0].getPath().getName()


def get_mtime(spark: SparkSession, file: str) -> float:
    """Return a file's modification time in seconds since the epoch."""
    fs, path = _resolve_path(spark, file)
    return fs.getFileStatus(path).getModificationTime() / 1000


def set_mtime(spark: SparkSession, file: str, seconds: float) -> None:
    """Set a file's modification time in seconds since the epoch."""
    fs, path = _resolve_path(spark, file)
    fs.setTimes(path, int(seconds * 1000), -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    fs, path = _resolve_path(spark, source)
    if not fs.rename(path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, or 0 if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
