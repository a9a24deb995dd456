"""Path-based tables with a fixed schema and partitioning, in any format that Spark supports."""

import json
import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.schema import HIGH_CARDINALITY_COLUMNS
from tripmill.sources import files

WRITE_MODES = ("append", "overwrite")
# Session config key for the default table format.
FORMAT_SETTING = "spark.tripmill.tableFormat"
# Prevents a backlog from becoming a single unbounded micro-batch.
FILES_PER_BATCH = 10_000

# Plain file formats with no transaction log. Any other format is assumed to be transactional.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
# Spark's readers skip directories that begin with an underscore.
_STAGING_FOLDER = "_staging"
# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of upstream tasks whose rows are combined into one file per partition of a compact table.
_TASKS_PER_COMPACT_FILE = 256
# Disable Parquet dictionary encoding for high-cardinality columns, where it is wasted work.
_ENCODINGS = {
    f"parquet.enable.dictionary#{name}": "false" for name in HIGH_CARDINALITY_COLUMNS
}


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``, partitioned by numeric or date columns.

    Partitions are identified by directory, such as ``pickup_year=2023/pickup_month=3``. A
    ``compact`` table is written as one file per partition, or more as it grows, which suits
    aggregates. Trip tables are written without a shuffle, unless ``arrange`` repartitions them
    first. ``max_file_rows``, if set, limits the number of rows per file.

    Replacement rows are first written in full to ``<path>.staging``. A failure during staging
    leaves the table unchanged; after a later failure, ``recovered`` completes the overwrite.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    compact: bool = False
    table_format: str | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None
    max_file_rows: int | None = None

    def in_format(self, table_format: str | None) -> "Table":
        """Return a copy using ``table_format``; None means the session format (default Parquet)."""
        return replace(self, table_format=table_format)

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Raises if it is missing, so a mistyped path is not treated as empty."""
        return self.spark.read.load(self.path, self._format, self.schema).select(
            *self.schema.names
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else self._no_rows()

    def read_files_since(self, timestamp: Column) -> DataFrame:
        """Read at least the rows written since ``timestamp``; plain formats prune older files."""
        is_recent = F.col("_metadata.file_modification_time") >= timestamp
        return self.read().filter(is_recent) if self._is_just_files else self.read()

    def read_stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read an append-only table as a stream."""
        path = self.path
        if files.is_file(self.spark, path):
            # File stream sources accept only directories and globs, so match the file with a glob.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(
            path, self._format, self.schema if self._is_just_files else None
        )

    def write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Overwrite or append to the table. ``rows`` may be derived from the table itself."""
        if mode not in WRITE_MODES:
            raise ValueError(f"Unknown write mode {mode!r}; use one of {WRITE_MODES}")
        if self.recovered().exists() and mode == "overwrite" and self._is_just_files:
            self._replace(rows, partitions=None)
        else:
            self._save(rows, mode)

    def append_once(self, rows: DataFrame, write_id: str) -> None:
        """Append ``rows``, using ``write_id`` as the idempotency key.

        The rows are fully staged and then moved into the table. A retry after a failure at any
        point restages them or moves the remaining files, so they are written exactly once.
        """
        if not self._is_just_files:
            self._save(rows, "append", txnAppId=write_id, txnVersion="0")
            return
        staging_table = replace(
            self.recovered(), path=f"{self.path}/{_STAGING_FOLDER}/{write_id}"
        )
        if not files.exists(self.spark, f"{staging_table.path}.complete"):
            staging_table._save(rows, "overwrite")
            files.touch(self.spark, f"{staging_table.path}.complete")
        self._move_in(staging_table)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, matching existing rows on ``keys`` with null-safe equality.

        The keys must determine the partition. Only the partitions present in ``rows`` are
        rewritten, and the operation is idempotent.
        """
        if not self.recovered().exists():
            self.write(rows, "append")
            return
        partitions = self.partitions_of(rows)
        existing_df = self.read().filter(self.in_partitions(partitions))
        join_condition = reduce(
            operator.and_, (existing_df[key].eqNullSafe(rows[key]) for key in keys)
        )
        merged_df = existing_df.join(rows, join_condition, "left_anti").unionByName(
            rows
        )
        self.rewrite_partitions(partitions, merged_df)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``.

        Nothing is staged, so use this only for rows that a retry can recompute from other tables.
        """
        self.recovered()._swap_partitions(rows, partitions)

    def rewrite_partitions(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be read from those same partitions."""
        if partitions:
            self.recovered()._replace(rows, sorted(partitions))

    def recovered(self) -> "Table":
        """Complete any interrupted overwrite and return the table. Call this before modifying it.

        The name of a marker file records the state of the overwrite: pending, cleared or done.
        """
        staging_table = self._staged()
        pending_marker, cleared_marker, done_marker = map(
            self._staging_path, ("pending", "cleared", "done")
        )
        if files.exists(self.spark, pending_marker):
            partitions = json.loads(files.read_bytes(self.spark, pending_marker))
            if partitions is None:
                self._clear()
                files.rename(self.spark, pending_marker, cleared_marker)
            else:
                self._swap_partitions(staging_table.read(), partitions)
                files.rename(self.spark, pending_marker, done_marker)
                staging_table._clear()
        if files.exists(self.spark, cleared_marker):
            self._move_in(staging_table)
            files.rename(self.spark, cleared_marker, done_marker)
        return self

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partition names in ``rows``: at most one per calendar date or month."""
        partitions_df = rows.select(*self.partition_by).distinct()
        return {
            name for (name,) in partitions_df.select(self._partition_name()).collect()
        }

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a filter for ``partitions`` that enables partition pruning on table reads."""
        return self._partition_name().isin(sorted(partitions))

    @property
    def _format(self) -> str:
        return (
            self.table_format or self.spark.conf.get(FORMAT_SETTING, "parquet")
        ).lower()

    @property
    def _is_just_files(self) -> bool:
        return self._format in _FILE_FORMATS

    def _partition_name(self) -> Column:
        segments = [
            F.concat(
                F.lit(f"{key}="),
                F.ifnull(F.col(key).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for key in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def _staging_path(self, name: str) -> str:
        return f"{self.path.rstrip('/')}.staging/{name}"

    def _staged(self) -> "Table":
        return replace(self, path=self._staging_path("rows"), arrange=None)

    def _replace(self, rows: DataFrame, partitions: list[str] | None) -> None:
        self._staged()._save(rows, "overwrite")
        files.write_bytes(
            self.spark, self._staging_path("done"), json.dumps(partitions).encode()
        )
        files.rename(
            self.spark, self._staging_path("done"), self._staging_path("pending")
        )
        self.recovered()

    def _swap_partitions(self, rows: DataFrame, partitions: Collection[str]) -> None:
        partitions_to_clear = (
            set(partitions) - self.partitions_of(rows) if partitions else ()
        )
        self._save(rows, "overwrite", overwrite_scope="dynamic")
        # Dynamic overwrite only replaces partitions that receive rows, so clear the others here.
        if partitions_to_clear and not self._is_just_files:
            self._save(
                self.read().filter(~self.in_partitions(partitions_to_clear)),
                "overwrite",
            )
            return
        for partition in partitions_to_clear:
            empty_df = self._no_rows().drop(*self.partition_by)
            empty_df.write.save(f"{self.path}/{partition}", self._format, "overwrite")

    def _move_in(self, staging_table: "Table") -> None:
        partition_depth = len(self.partition_by)

        def get_destination(file_path: str) -> str:
            return "/".join([self.path, *file_path.split("/")[-partition_depth - 1 :]])

        files.move_files(
            self.spark,
            f"{staging_table.path}/{'*/' * partition_depth}part-*",
            get_destination,
        )

    def _clear(self) -> None:
        self._no_rows().write.save(
            self.path,
            self._format,
            "overwrite",
            list(self.partition_by),
            partitionOverwriteMode="static",
        )

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_scope: str = "static",
        **options: str,
    ) -> None:
        rows = (self.arrange(rows) if self.arrange else rows).select(*self.schema.names)
        if self.compact and self.partition_by:
            # An explicit count stops AQE from coalescing all the small partitions into one task.
            num_tasks = self.spark.sparkContext.defaultParallelism
            file_index = F.floor(F.spark_partition_id() / _TASKS_PER_COMPACT_FILE)
            rows = rows.repartition(num_tasks, *self.partition_by, file_index)
        if self.max_file_rows:
            options["maxRecordsPerFile"] = str(self.max_file_rows)
        writer = rows.write.options(
            partitionOverwriteMode=overwrite_scope, **_ENCODINGS, **options
        )
        writer.save(self.path, self._format, mode, list(self.partition_by))

    def _no_rows(self) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)
