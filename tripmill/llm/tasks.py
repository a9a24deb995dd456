"""Utilities for Python code in Spark tasks: package distribution, batching and shared file I/O."""

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tripmill.sources import files
from tripmill.sources.workspace import new_work_folder

Batches = Iterator[pa.RecordBatch]

# Per-word arrays use far more memory than the raw text, so tasks process this much text at a time.
SLICE_BYTES = 2 * 2**20

# Above this many tasks, shuffle metadata outweighs the data, so each task gets more groups instead.
MAX_TASKS = 50_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    The JVM and Python hold several off-heap copies of each batch, which Spark's memory manager
    does not track.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, SLICE_BYTES)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_work_folder(spark, _PACKAGE_DIR.name)}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the executors."""

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused, so release unused memory for the next task.
        pa.default_memory_pool().release_unused()

    prepare_session(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Apply ``func`` to bounded-size groups with ``applyInArrow``, in about ``n_tasks`` tasks.

    Spark would otherwise size partitions by bytes, a poor proxy for the cost of these groups.
    """
    spark = df.sparkSession
    prepare_session(spark)
    parallelism = spark.sparkContext.defaultParallelism
    repartitioned_df = df.repartition(max(min(n_tasks, MAX_TASKS), parallelism), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: func(group), schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text yields no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = split.flatten().dictionary_encode()
        counts = pc.list_value_length(split).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a task output folder and return its fully qualified path. Fail if it exists."""
    if files.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists already, and its files would mix with the new ones"
        )
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    stripped_path = re.sub("^file:(//)?", "", path)
    if not re.match(r"\w+:/", stripped_path):
        return fs.LocalFileSystem(use_mmap=True), stripped_path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a Spark path or URI for reading. Local files are memory-mapped."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. A task retry replaces the whole file."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
