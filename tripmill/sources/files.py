"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any path that Spark can read:
local directories, HDFS and object stores.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import permutations

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents, unless it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories, unless it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically on every node."""
    return _resolve_path(spark, path)[1].toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list non-empty entries that Spark skips for their ``_`` or ``.`` prefix."""
    fs, hadoop_path = _resolve_path(spark, folder)
    path_cls, glob_prefix, hidden_paths = (
        spark._jvm.org.apache.hadoop.fs.Path,
        hadoop_path.toString(),
        [],
    )
    while fs.globStatus(path_cls(f"{glob_prefix}/*")):
        matches = [
            status.getPath()
            for status in fs.globStatus(path_cls(f"{glob_prefix}/[_.]*"))
        ]
        hidden_paths += [
            path.toString()
            for path in matches
            if fs.getContentSummary(path).getLength()
        ]
        glob_prefix += "/[^_.]*"
    return sorted(hidden_paths)


def move_files(
    spark: SparkSession, pattern: str, get_destination: Callable[[str], str]
) -> None:
    """Move the files matching a glob pattern, concurrently because object stores are slow."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def move_file(status) -> None:
        source = status.getPath()
        destination = path_cls(get_destination(source.toString()))
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"Could not move {source} to {destination}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(move_file, fs.globStatus(hadoop_path)))


def require_disjoint_paths(spark: SparkSession, **paths: str) -> None:
    """Raise ValueError for equal or nested paths, since writing one would corrupt the other."""
    qualified_paths = {
        name: _resolve_path(spark, path)[1].toString().rstrip("/") + "/"
        for name, path in paths.items()
    }
    for outer, inner in permutations(qualified_paths, 2):
        if qualified_paths[inner].startswith(qualified_paths[outer]):
            raise ValueError(
                f"The {inner} path {paths[inner]} must lie apart from "
                f"the {outer} path {paths[outer]}"
            )
