"""Finding benchmark items inside documents, with built-in functions only.

Each item is fingerprinted in windows of its own size, rounded down to one of ``WINDOW_SIZES``.
Windows of those sizes slide over every document word by word, and look their fingerprints up block
by block, which finds all that lie within a Hamming radius of an item's. Each hit tells where the
item would begin. The passage there, exactly as long as the item, is then compared with it by the
weighted Jaccard similarity of their word shingles.

An edit can by chance move a fingerprint beyond the radius. But a passage that reaches the threshold
has few edits, and so a long stretch without any. Each item therefore also has anchors: smaller
windows, so close together that any such stretch holds one of them unchanged.

The features of a fingerprint are pairs of neighbouring words. With single words, all windows that
are full of "the" and "of" would lie close together, and hits would grow with the benchmark.

Documents are never shuffled. The index is broadcast, in several parts and passes if it is large.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import simhash
from tripmill.llm.expressions import (
    prevent_inlining,
    null_to_empty,
    shingle_hashes,
    text_digest,
)
from tripmill.llm.rows import join_findings, drop_flagged_rows
from tripmill.operators.joins import broadcast_if_small, join_group_figures
from tripmill.sources.workspace import materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RADIUS = 7
# About 100 MB as a broadcast, or 10,000 items of 40 words.
INDEX_ROWS_PER_PASS = 2_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _hashes(text: str) -> Column:
    """A hash of each pair of neighbouring words. A shingle of n words is a run of n - 1 of them."""
    words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0)
    return shingle_hashes(words, 2)


def _largest_window_size(length: Column) -> Column:
    """The largest window size that fits into so many hashes; null if none does."""
    return F.array_max(
        F.filter(F.lit(list(simhash.WINDOW_SIZES)), lambda size: size <= length)
    )


def _min_matching_run_length(n_hashes: Column, width: int, threshold: float) -> Column:
    """How many of an item's hashes stand in a row in any passage that reaches the threshold.

    Each break between two stretches puts at least ``width`` foreign shingles into the passage.
    """
    shingles = n_hashes - (width - 1)
    # Rounding keeps a passage that lies exactly on the threshold.
    breaks = F.floor(F.round(shingles * (1 - threshold) / (1 + threshold) / width, 9))
    shared = threshold * (shingles + breaks * width)
    return F.greatest(F.floor(shared / (breaks + 1)), F.lit(1)).cast("int") + (
        width - 1
    )


def _deduplicate_items(benchmark: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per ``item``: its smallest ``item_id``, its ``hashes``, and the sizes of its windows."""
    n_hashes = F.size("hashes")
    return (
        benchmark.groupBy(_hashes("text").alias("hashes"))
        .agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "size": _largest_window_size(n_hashes),
            }
        )
        .filter(F.col("size").isNotNull() & (n_hashes >= width))
        .withColumn("intact", _min_matching_run_length(n_hashes, width, threshold))
        .withColumn("anchor_size", _largest_window_size(F.col("intact")))
    )


def _collect_window_sizes(items: DataFrame) -> Sequence[int]:
    """The sizes that any item needs, or else the smallest."""
    needed = items.select(F.explode(F.array("size", "anchor_size"))).dropna().distinct()
    return sorted(size for (size,) in needed.collect()) or simhash.WINDOW_SIZES[:1]


def _build_blocking_index(
    items: DataFrame, sizes: Sequence[int], radius: int
) -> DataFrame:
    """The ``block`` keys of each item's overlapping windows, and of its anchors."""
    fingerprints = simhash.sliding_fingerprints(items, sizes)
    start, size, anchor_size, wanted = map(
        F.col, ("start", "size", "anchor_size", "wanted")
    )

    def windows(length: Column, stride: Column) -> DataFrame:
        last = F.size("hashes") - length
        is_indexed = (start == last) | ((start < last) & (start % stride == 0))
        return fingerprints.filter(is_indexed).select(
            "item",
            length.alias("size"),
            F.size("hashes").alias("item_words"),
            start.alias("offset"),
            simhash.fingerprint_for_size(length, sizes).alias("wanted"),
        )

    item_sized = windows(size, stride=F.ceil(size / 4)).withColumn(
        "block", F.explode(simhash.probe_keys_within_radius(wanted, size, radius))
    )
    # An unchanged anchor agrees in every block, so one is enough to find it.
    anchors = windows(anchor_size, stride=F.col("intact") - anchor_size + 1).withColumn(
        "block", simhash.block_keys(wanted, size)[0]
    )
    return item_sized.union(anchors)


def _find_candidate_passages(
    documents: DataFrame, index: DataFrame, sizes: Sequence[int], radius: int
) -> DataFrame:
    """The distinct ``passage`` of a text that each hit aligns with its ``item``."""
    texts = documents.select(
        prevent_inlining(key=text_digest("text"), hashes=_hashes("text"))
    )
    keys = [
        key
        for size in sizes
        for key in simhash.block_keys(simhash.fingerprint_for_size(size, sizes), size)
    ]
    probes = simhash.sliding_fingerprints(texts, sizes).withColumn(
        "block", F.explode(F.array(*keys))
    )
    distance = F.bit_count(
        simhash.fingerprint_for_size(F.col("size"), sizes).bitwiseXOR(F.col("wanted"))
    )
    begin = F.col("start") - F.col("offset")
    first_word = F.greatest(begin, F.lit(0))
    passage = F.slice(
        "hashes", first_word + 1, F.col("item_words") + begin - first_word
    )

    passes = index.count() // INDEX_ROWS_PER_PASS + 1
    part = F.pmod(F.xxhash64("item", "offset"), F.lit(passes))
    hits = [
        probes.join(F.broadcast(index.filter(part == number)), "block")
        .filter(distance <= radius)
        .select("key", "item", first_word.alias("first_word"), passage.alias("passage"))
        for number in range(passes)
    ]
    return (
        reduce(DataFrame.union, hits)
        .groupBy("key", "item", "passage")
        .agg(F.min("first_word").alias("first_word"), F.count("*").alias("hits"))
    )


def _weighted_shingles(items: DataFrame, width: int) -> DataFrame:
    """Per item, its shingles by weight. One that n items share, like a template, weighs 1/n."""
    shingles = F.explode(F.array_distinct(shingle_hashes(F.col("hashes"), width)))
    held = items.select("item", "item_id", shingles.alias("shingle"))
    return (
        join_group_figures(
            held, held.groupBy("shingle").count(), ["shingle"], size="count"
        )
        .groupBy("item", "item_id", (1 / F.col("count")).alias("weight"))
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item", "item_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "shingles"))).alias(
                "weighted"
            )
        )
    )


def _weighted_jaccard(weighted: Column, found: Column) -> Column:
    """Weighted Jaccard similarity, in which shingles that the item lacks weigh 1."""

    def total(count) -> Column:
        return F.aggregate(
            weighted,
            F.lit(0.0),
            lambda so_far, group: so_far + group["weight"] * count(group["shingles"]),
        )

    shared = total(lambda shingles: F.size(F.array_intersect(shingles, found)))
    foreign = F.size(F.array_except(found, F.flatten(weighted["shingles"])))
    return shared / (total(F.size) + foreign)


def _find_contaminated_texts(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Per ``key`` of a contaminated text: its ``n_items`` and the ``closest`` of them."""
    width = shingle_words - 1
    items = materialize_as_parquet(
        _deduplicate_items(benchmark, width, threshold), "benchmark-items"
    )
    sizes = _collect_window_sizes(items)
    index = materialize_as_parquet(
        _build_blocking_index(items, sizes, radius), "benchmark-index"
    )
    weighted = broadcast_if_small(
        materialize_as_parquet(_weighted_shingles(items, width), "benchmark-shingles")
    )

    found = F.array_distinct(shingle_hashes(F.col("passage"), width))
    match = F.struct(
        (-F.col("similarity")).alias("rank"), "item_id", "first_word", "similarity"
    )
    return (
        _find_candidate_passages(documents, index, sizes, radius)
        .select("*", prevent_inlining(found=found))
        .join(weighted, "item")
        .select(
            "*",
            prevent_inlining(
                similarity=_weighted_jaccard(F.col("weighted"), F.col("found"))
            ),
        )
        .filter(F.col("similarity") >= threshold)
        .groupBy("key")
        .agg(
            F.max("hits").alias("copies"),
            F.count_distinct("item").alias("n_items"),
            F.min(match).alias("closest"),
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Per document: ``doc_id``, ``contaminated``, and the ``n_items`` that it holds.

    ``item_id``, ``first_word`` and ``similarity`` describe the closest match; of equal ones, that
    with the smallest item id and then the earliest. ``benchmark`` has an ``item_id`` and a
    ``text``. The options are ``threshold``, ``radius`` and ``shingle_words``, which is at least 2.

    Case and punctuation are ignored. A verbatim item is always found, anywhere in a text of any
    length. An edited one that reaches the threshold always becomes a candidate, placed by its
    unchanged stretches. Only where shingles repeat, or are shared between items, can there be more
    edits than the anchors allow for, and then one of its windows has to stay within the radius.

    Items shorter than a shingle, null ones included, are no evidence and match nothing, and
    repeated items count once. A null or empty text is clean. Every row comes back, also a repeated
    one or one with a null id. With no items all documents are clean, and no documents give no rows.
    """
    leaks = _find_contaminated_texts(documents, benchmark, **options)
    return join_findings(
        documents.select("doc_id", "text"), text_digest("text"), leaks, "left"
    ).select(
        "row.doc_id",
        F.col("closest").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "closest.item_id",
        "closest.first_word",
        "closest.similarity",
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """The rows that ``flag_contaminated`` finds clean, with all their columns."""
    return drop_flagged_rows(
        documents,
        text_digest("text"),
        _find_contaminated_texts(documents, benchmark, **options),
    )
