"""URL filtering against allow and block lists that may not fit in memory.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or its subdomains
by path prefix. Spark writes the rules to index files sorted by 64-bit xxhash digest, which tasks
memory-map and probe by binary search. Full keys are stored alongside the digests, so a hash
collision cannot produce a wrong verdict. The URLs are never shuffled.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmill.llm.expressions import ascii_lower, null_to_empty, url_host, url_path
from tripmill.llm.tasks import (
    create_output_folder,
    map_groups,
    open_file,
    publishing,
    expand_runs,
)
from tripmill.sources.workspace import new_work_folder, materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
ENTRIES_PER_FILE = 2_000_000
LOCAL_COPY_LIMIT_BYTES = 8 * 2**30

# Must match the seed used by Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class RuleIndex:
    """An on-disk rule index, hash-partitioned into files by digest modulo ``parts``.

    It holds one entry per rule, plus one entry per host listing the path lengths of that host's
    rules.
    """

    folder: str
    parts: int
    files: Mapping[int, str]
    longest_host: int
    is_copied: bool

    def look_up(self, keys: Sequence[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield the position in ``keys`` and the ``column`` value of each key in the index."""
        hashes = (xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        key_array = pa.array(keys, pa.string())
        partition_ids = digests % self.parts
        for partition_id, name in self.files.items():
            positions = np.flatnonzero(partition_ids == partition_id)
            if len(positions):
                path = (
                    SparkFiles.get(name) if self.is_copied else f"{self.folder}/{name}"
                )
                with open_file(path) as file:
                    entries = pa.ipc.open_file(file).get_batch(0)
                    matched, rows = lookup_keys(
                        entries, digests[positions], key_array.take(positions)
                    )
                    yield from zip(
                        positions[matched].tolist(),
                        entries[column].take(rows).to_pylist(),
                    )


def lookup_keys(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return matched key positions and their entry rows. Entries must be sorted by ``digest``."""
    sorted_digests = entries["digest"].to_numpy(zero_copy_only=True)
    starts = np.searchsorted(sorted_digests, digests, "left")
    positions, offsets = expand_runs(
        np.searchsorted(sorted_digests, digests, "right") - starts
    )
    rows = starts[positions] + offsets
    is_match = pc.equal(entries["key"].take(rows), keys.take(positions)).to_numpy(
        zero_copy_only=False
    )
    return positions[is_match], rows[is_match]


def build_rule_index(
    rules: DataFrame,
    entries_per_file: int = ENTRIES_PER_FILE,
    local_copy_limit: int = LOCAL_COPY_LIMIT_BYTES,
) -> RuleIndex:
    """Write the rules to sorted index files in the shared folder.

    An index of at most ``local_copy_limit`` bytes is copied to each executor's local disk and
    memory-mapped there; a larger one is read directly from shared storage.

    A null path matches every path. Rules with no host, or with a non-empty path that lacks a
    leading slash, are dropped. Rules are deduplicated, and block takes precedence when they
    conflict. Any verdict other than allow, including null, is treated as block.
    """
    spark = rules.sparkSession
    is_valid_host = F.col("host").rlike(r"\A[^/]+\z")
    valid_rules = rules.select(
        ascii_lower("host").alias("host"),
        null_to_empty("path").alias("path"),
        F.when(F.col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
    ).filter(is_valid_host & F.col("path").rlike(r"\A(/|\z)"))
    rule_entries = valid_rules.select(F.concat("host", "path").alias("key"), "verdict")
    host_entries = valid_rules.select(
        F.col("host").alias("key"), F.length("path").alias("path_length")
    )
    entries = materialize_as_parquet(
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("digest", F.xxhash64("key")),
        "rules",
    )
    host_length = F.when(F.size("path_lengths") > 0, F.length("key"))
    entry_count, max_host_length = entries.agg(F.count("*"), F.max(host_length)).first()
    num_partitions = entry_count // entries_per_file + 1

    folder = create_output_folder(spark, new_work_folder(spark, "rule-index"))
    partitioned = entries.withColumn("part", F.pmod("digest", F.lit(num_partitions)))
    schema = "part long, name string, size long"
    index_files = map_groups(
        partitioned,
        ["part"],
        partial(_write_index_partition, folder),
        schema,
        num_partitions,
    ).collect()
    is_copied = sum(file.size for file in index_files) <= local_copy_limit
    for file in index_files if is_copied else []:
        spark.sparkContext.addFile(f"{folder}/{file.name}")
    file_names = {file.part: file.name for file in index_files}
    return RuleIndex(
        folder, num_partitions, file_names, max_host_length or 0, is_copied
    )


def _write_index_partition(folder: str, entries: pa.Table) -> pa.Table:
    name = f"rules-{uuid.uuid4().hex}.arrow"
    ordered = entries.drop_columns("part").sort_by("digest").combine_chunks()
    with publishing(f"{folder}/{name}") as sink, pa.ipc.new_file(
        sink, ordered.schema
    ) as writer:
        writer.write_table(ordered)
    return pa.table(
        {"part": entries["part"][:1], "name": [name], "size": [ordered.nbytes]}
    )


def _candidate_domains(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any too long to match a rule."""
    if len(host) <= max_length:
        yield host
    dot = host.find(".", max(len(host) - max_length - 1, 0))
    while dot >= 0:
        yield host[dot + 1 :]
        dot = host.find(".", dot + 1)


def _match_longest_rules(
    index: RuleIndex, hosts: list[str], paths: list[str]
) -> pa.StructArray:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _candidate_domains(host, index.longest_host)
    ]
    candidates = []
    for position, path_lengths in index.look_up(
        [domain for _, domain in domains], "path_lengths"
    ):
        row, domain = domains[position]
        prefix_lengths = (
            length for length in path_lengths if length <= len(paths[row])
        )
        candidates += [
            (row, domain, domain + paths[row][:length]) for length in prefix_lengths
        ]

    candidates.sort(key=lambda candidate: (len(candidate[2]), len(candidate[1])))
    best_matches = [(None, None)] * len(hosts)
    for position, verdict in sorted(
        index.look_up([rule for *_, rule in candidates], "verdict")
    ):
        row, _, rule = candidates[position]
        best_matches[row] = rule, verdict
    return pa.array(
        best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )


def _match_url(index: RuleIndex, url: Column | str) -> Column:
    @F.arrow_udf("rule string, verdict string")
    def match_longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _match_longest_rules(index, hosts.to_pylist(), paths.to_pylist())

    return match_longest_rule(url_host(url), url_path(url))


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each page.

    The longest matching rule applies, with ties broken by the longer host. If none matches, the
    rule is null and the verdict is ``default``. A null URL, or one without ``://``, has an empty
    host and path. URL length is unlimited. All rows are preserved, including duplicates and those
    with a null id. Empty input returns no rows.
    """
    return pages.select(
        "page_id", "url", _match_url(index, "url").alias("ruling")
    ).select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "ruling.rule",
        F.coalesce("ruling.verdict", F.lit(default)).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return the rows whose ``url`` is allowed by ``classify_urls``, keeping all columns."""
    return pages.filter(
        F.coalesce(_match_url(index, "url")["verdict"], F.lit(default)) == ALLOW
    )
