"""Near-duplicate detection with an exact Jaccard join on word shingles and connected components.

1. Collapse all documents with identical shingle sets into one node.
2. Use PartEnum signatures to prune sets that cannot have a match, which is nearly all of them.
3. Keep only the rarest signatures of each remaining set. Similar sets still share at least one.
4. Group sets that share signatures into tiles of bounded size. Each set is compared against its own
   tile and any tile containing a set with one of its signatures.
5. Process each tile pair in a single task, which computes exact intersection sizes.

No pair is missed or compared twice. A large group of near duplicates is spread across many tasks,
none of which has to emit its pairs.

Large candidate groups are first pre-clustered tile by tile, in linear time. Sets in the same
cluster are still compared with all other sets in step 4, but not with each other.

- To count edges, each tile uses its majority shingles as a centroid. Tiles of the same near
  duplicates produce the same centroid, and the sets close to it are guaranteed to form a clique.
- Deduplication needs the components, but not every edge within them. It clusters sets that are
  connected within overlapping tiles, which also covers more loosely connected groups.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.components import connected_components
from tripmill.llm.expressions import null_to_empty, text_digest
from tripmill.llm.partenum import (
    PartEnum,
    majority_set,
    intersection_sizes,
    shingle_sets,
)
from tripmill.llm.rows import join_findings, salted_shuffle_join, drop_flagged_rows
from tripmill.llm.shared_signatures import (
    shingle_set_digest,
    find_shared_signatures,
    key_to_tag,
)
from tripmill.llm.tasks import Batches, map_batches, map_groups, slice_text_batches
from tripmill.operators.joins import join_group_figures
from tripmill.sources.workspace import materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target number of sets per tile. Tiles hold fewer when the sets are large.
TILE_SETS = 1_500
TILE_SHINGLES = 1_000_000
# For more parallelism, split a group that fills only a few tiles into up to this many smaller ones.
_SPREAD_TILES = 16
_SMALLEST_TILE_SHARE = 1 / 8
# Sentinel cluster id for unclustered sets. Node ids are never negative.
_UNASSIGNED = -1


def _row_key() -> Column:
    return text_digest(
        F.concat(
            null_to_empty(F.col("doc_id").cast("string")),
            F.lit(":"),
            null_to_empty("text"),
        )
    )


def _count_as(name: str) -> Column:
    return F.count("*").alias(name)


def _find_large_groups(nodes: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return ``tiles``, ``sets`` and ``extra_aggs`` for each ``key`` that needs multiple tiles."""
    size_in_tiles = F.sum(
        F.greatest(F.col("n_shingles") / TILE_SHINGLES, F.lit(1 / TILE_SETS))
    )
    n_small_tiles = F.least(size_in_tiles / _SMALLEST_TILE_SHARE, F.lit(_SPREAD_TILES))
    n_tiles = F.ceil(F.greatest(size_in_tiles, n_small_tiles)).alias("tiles")
    return (
        nodes.groupBy(key)
        .agg(n_tiles, _count_as("sets"), *extra_aggs)
        .filter(F.col("tiles") > 1)
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Hash-partition each ``crowd`` group, adding ``tile`` and, if there are several, ``tiles``."""
    bucket = F.pmod(F.xxhash64("crowd", "node"), F.coalesce("tiles", F.lit(1)))
    with_tile_counts = join_group_figures(
        nodes, _find_large_groups(nodes, "crowd"), ["crowd"], size="sets", how="left"
    )
    return with_tile_counts.withColumn("tile", F.xxhash64("crowd", bucket))


def _plan_tile_comparisons(nodes: DataFrame) -> DataFrame:
    """Return each node's ``tile`` and the tiles to compare (``meets``) outside its ``cluster``."""
    cluster = F.col("cluster")
    is_unassigned = cluster == _UNASSIGNED
    group_key = F.when(is_unassigned, F.col("first")).otherwise(F.bitwise_not(cluster))
    tiled = _assign_tiles(nodes.withColumn("crowd", group_key))

    node_signatures = tiled.select(
        "node", "cluster", "tile", F.explode("signatures").alias("signature")
    )
    targets = F.filter(
        "places", lambda location: is_unassigned | (location["cluster"] != cluster)
    )
    signature_tiles = (
        node_signatures.groupBy("signature")
        .agg(
            F.collect_set(F.struct("cluster", "tile")).alias("places"),
            _count_as("holders"),
        )
        .filter(F.size("places") > 1)
        .withColumn("cluster", F.explode(F.array_distinct("places.cluster")))
        .select("signature", "cluster", "holders", targets["tile"].alias("meets"))
        .filter(F.size("meets") > 0)
    )
    cross_tile_comparisons = salted_shuffle_join(
        node_signatures, signature_tiles, ["signature", "cluster"], size="holders"
    )
    return (
        tiled.filter(is_unassigned)
        .select("node", "tile", F.array("tile").alias("meets"))
        .union(cross_tile_comparisons.select("node", "tile", "meets"))
        .groupBy("node", "tile")
        .agg(F.array_distinct(F.flatten(F.collect_set("meets"))).alias("meets"))
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"))


class _SimilarPairs(NamedTuple):
    """Matches within a tile pair. ``left`` and ``right`` are row indices into its table."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


class JaccardJoin:
    """Jaccard similarity self-join of documents on their ``shingle_words``-word shingle sets.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle, and long texts are never truncated. Null or empty
    texts match nothing, not even each other. ``threshold`` is inclusive. Every row is a separate
    document, including duplicate rows and duplicate or null ids. Empty input gives an empty result.

    The constructor eagerly finds candidates and materializes them in the shared workspace. The
    documents are scanned several times, so they should come from a stored table.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ) -> None:
        self._documents = documents
        self._width = shingle_words
        self._scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
        self._members = materialize_as_parquet(self._describe(), "set-members")
        sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")
        self._sets = (
            self._members.filter(F.col("n_shingles") > 0)
            .groupBy("key", "n_shingles")
            .agg(_count_as("copies"), F.min(sort_key).alias("leader"))
        )
        [total_shingles] = self._members.agg(F.sum("n_shingles")).first()
        shared_signatures = find_shared_signatures(
            documents, shingle_words, self._scheme, total_shingles or 0
        )
        candidates = shared_signatures.join(
            self._sets.select("*", key_to_tag("key")), "tag"
        ).drop("tag")
        nodes = candidates.withColumn("node", F.monotonically_increasing_id())
        self._nodes = materialize_as_parquet(nodes, "candidate-sets")
        self._signed = materialize_as_parquet(
            self._rarest_signatures(), "rarest-signatures"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the document's connected component, its own included.
        """
        return self._grouped(self._counted_links()).select(
            "doc_id",
            "n_shingles",
            F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` per similar pair of distinct sets.

        Each set is identified by its smallest document id, and the smaller id is on the left.
        """
        compare = partial(_compare_tiles, scheme=self._scheme, report=_list_pairs)
        similar_pairs = self._meet(
            self._all_meetings(), compare, "one long, other long, similarity double"
        )
        ids = F.array_sort(F.array("one", "other"))
        return similar_pairs.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def deduplicated(self) -> DataFrame:
        """Keep one row with the smallest id from each component, preserving all columns."""
        grouped = self._grouped(self._spanning_links()).filter(
            F.col("leader").isNotNull()
        )
        is_canonical = (F.col("row_key") == F.col("leader.row_key")).alias("stays")
        row_counts = grouped.groupBy(F.col("row_key").alias("key"), is_canonical).agg(
            _count_as("copies")
        )
        duplicates = materialize_as_parquet(
            row_counts.filter(~F.col("stays") | (F.col("copies") > 1)), "surplus-rows"
        )
        unique_rows = drop_flagged_rows(self._documents, _row_key(), duplicates)
        canonical_keys = duplicates.filter("stays")
        if canonical_keys.isEmpty():
            return unique_rows
        canonical_copies = join_findings(
            self._documents, _row_key(), canonical_keys, "left_semi"
        )
        return unique_rows.union(
            canonical_copies.dropDuplicates(["key"]).select("row.*")
        )

    def _describe(self) -> DataFrame:
        rows = self._documents.select(
            F.col("doc_id").cast("long"),
            _row_key().alias("row_key"),
            F.col("text").cast("string"),
        )
        schema = "doc_id long, row_key binary, key binary, n_shingles long"
        set_metadata = map_batches(
            rows, partial(_with_shingle_sets, width=self._width, whole=False), schema
        )
        return set_metadata.withColumn("key", F.coalesce("key", "row_key"))

    def _rarest_signatures(self) -> DataFrame:
        """Return each node's rarest ``signatures`` and the ``first`` and ``last`` node sharing any.

        This is prefix filtering: sets that share n signatures still share at least one after each
        drops its last n - 1 in a global order.
        """
        node_signatures = self._nodes.select("node", "n_shingles", F.inline("bands"))
        node_signatures = node_signatures.withColumn(
            "signature", F.explode("signatures")
        ).drop("signatures")
        signature_stats = node_signatures.groupBy("signature").agg(
            _count_as("holders"),
            F.min("node").alias("first"),
            F.max("node").alias("last"),
        )
        ranked = F.sort_array(
            F.collect_list(F.struct("holders", "signature", "first", "last"))
        )
        rarest = F.slice("ranked", 1, F.size("ranked") - F.col("needed") + 1)
        return (
            salted_shuffle_join(
                node_signatures,
                signature_stats.filter(F.col("holders") > 1),
                ["signature"],
                size="holders",
            )
            .groupBy("node", "n_shingles", "band", "needed")
            .agg(ranked.alias("ranked"))
            .filter(F.size("ranked") >= F.col("needed"))
            .groupBy("node", "n_shingles")
            .agg(
                F.flatten(F.collect_list(rarest["signature"])).alias("signatures"),
                F.min(F.array_min(rarest["first"])).alias("first"),
                F.max(F.array_max(rarest["last"])).alias("last"),
            )
        )

    def _all_meetings(self) -> DataFrame:
        return _plan_tile_comparisons(
            self._signed.withColumn("cluster", F.lit(_UNASSIGNED))
        )

    def _counted_links(self) -> DataFrame:
        """Count all edges, deriving those within a large clique from its size alone."""
        intra_tile_comparisons = self._crowded(F.col("first"))
        if intra_tile_comparisons.isEmpty():
            return self._links(self._all_meetings())
        find_central = partial(_find_central_sets, scheme=self._scheme)
        schema = "node long, copies long, n_shingles long, centre binary"
        central_sets = materialize_as_parquet(
            self._meet(intra_tile_comparisons, find_central, schema), "central-sets"
        )

        clique_aggs = F.min("node").alias("cluster"), F.sum("copies").alias("documents")
        cliques = _find_large_groups(central_sets, "centre", *clique_aggs)
        clustered_nodes = salted_shuffle_join(
            central_sets, cliques, ["centre"], size="sets"
        )
        clique_edges = clustered_nodes.select(
            "node", "cluster", F.col("documents") - F.col("copies")
        )
        return self._links_beyond(clustered_nodes).union(clique_edges)

    def _spanning_links(self) -> DataFrame:
        """Return a subset of edges that yields the same connected components as the full graph."""
        # Assign each set to two tiles so that tiles overlap and their local components merge.
        intra_tile_comparisons = self._crowded(
            F.explode(F.array("first", F.bitwise_not("last")))
        )
        if intra_tile_comparisons.isEmpty():
            return self._links(self._all_meetings())
        initial_clusters = _find_components(
            self._links(intra_tile_comparisons)
        ).withColumnRenamed("component", "cluster")

        sizes = self._signed.select("node", "n_shingles")
        memberships = materialize_as_parquet(
            sizes.join(initial_clusters, "node"), "early-groups"
        )
        clustered_nodes = salted_shuffle_join(
            memberships,
            _find_large_groups(memberships, "cluster"),
            ["cluster"],
            size="sets",
        )
        return self._links_beyond(clustered_nodes).union(
            memberships.select("node", "cluster", F.lit(1))
        )

    def _crowded(self, group_key: Column) -> DataFrame:
        """Plan only the intra-tile comparisons for groups that span multiple tiles."""
        tiled = _assign_tiles(
            self._signed.select("node", "n_shingles", group_key.alias("crowd"))
        )
        return tiled.filter("tiles > 1").select(
            "node", "tile", F.array("tile").alias("meets")
        )

    def _links_beyond(self, clustered_nodes: DataFrame) -> DataFrame:
        """Find all edges except those between ``clustered_nodes`` in the same ``cluster``."""
        nodes = self._signed.join(
            clustered_nodes.select("node", "cluster"), "node", "left"
        )
        return self._links(
            _plan_tile_comparisons(
                materialize_as_parquet(
                    nodes.fillna({"cluster": _UNASSIGNED}), "clusters"
                )
            )
        )

    def _links(self, comparisons: DataFrame) -> DataFrame:
        """Return the local ``root`` and edge count ``links`` per tile pair and matched ``node``."""
        compare = partial(_compare_tiles, scheme=self._scheme, report=_summarise_links)
        return materialize_as_parquet(
            self._meet(comparisons, compare, "node long, root long, links long"),
            "links",
        )

    def _meet(
        self, comparisons: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the shingle sets of each tile pair to one task and apply ``func`` to them."""
        plan = materialize_as_parquet(
            comparisons.join(self._nodes.drop("bands"), "node"), "meetings"
        )
        [total_shingles] = plan.agg(
            F.sum(F.col("n_shingles") * F.size("meets"))
        ).first()
        canonical_keys = plan.select(
            F.col("leader.row_key").alias("key"), "copies"
        ).distinct()
        documents = self._documents.select("doc_id", "text")
        texts = join_findings(documents, _row_key(), canonical_keys, "left_semi")
        sets = map_batches(
            texts.select(F.col("row.text").cast("string").alias("text")),
            partial(_with_shingle_sets, width=self._width, whole=True),
            "key binary, shingles binary",
        )
        plan_with_shingles = plan.join(sets.dropDuplicates(["key"]), "key")
        tile_pairs = plan_with_shingles.withColumn("met", F.explode("meets")).select(
            F.least("tile", "met").alias("low"),
            F.greatest("tile", "met").alias("high"),
            *["tile", "node", "copies", "leader.doc_id", "shingles"],
        )
        return map_groups(
            tile_pairs,
            ["low", "high"],
            func,
            schema,
            (total_shingles or 0) // TILE_SHINGLES,
        )

    def _grouped(self, links: DataFrame) -> DataFrame:
        """Add the component ``leader`` and ``n_links`` to each member, both null for singletons."""
        connected_sets = materialize_as_parquet(
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(_find_components(links), "node")
            .join(self._nodes.select("node", "key", "leader"), "node"),
            "linked-sets",
        )
        component_leaders = connected_sets.groupBy("component").agg(
            F.min("leader").alias("head"), _count_as("sets")
        )
        sets_with_leader = salted_shuffle_join(
            connected_sets, component_leaders, ["component"], size="sets"
        )
        set_summaries = self._sets.join(
            sets_with_leader.select("key", "links", "head"), "key", "left"
        ).select(
            "key",
            "copies",
            F.coalesce("head", "leader").alias("leader"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        return salted_shuffle_join(
            self._members,
            set_summaries.filter(F.col("n_links") > 0),
            ["key"],
            size="copies",
            how="left",
        )


def _with_shingle_sets(batches: Batches, width: int, whole: bool) -> Batches:
    """Replace ``text`` with a set ``key`` (null if empty) and the set (``whole``) or its size."""
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], width)
        keys = pa.array(
            [
                shingle_set_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            pa.binary(),
        )
        keyed_batch = batch.append_column("key", keys).drop_columns("text")
        if whole:
            yield keyed_batch.append_column(
                "shingles", pa.array([shingles.tobytes() for shingles in sets])
            )
        else:
            yield keyed_batch.append_column(
                "n_shingles", pa.array(list(map(len, sets)))
            )


def _decode_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64) for shingles in table["shingles"].to_pylist()
    ]


def _find_central_sets(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    """Return the sets close to the tile's centroid, with the centroid's digest as ``centre``."""
    sets = _decode_shingle_sets(tile)
    sizes = np.array(list(map(len, sets)))
    centroid, n_shared = majority_set(sets)
    columns = {
        "node": tile["node"],
        "copies": tile["copies"],
        "n_shingles": sizes,
        "centre": [shingle_set_digest(centroid)] * len(sets),
    }
    return pa.table(columns).filter(scheme.is_central(n_shared, sizes, len(centroid)))


def _compare_tiles(
    tile_pair: pa.Table,
    scheme: PartEnum,
    report: Callable[[pa.Table, _SimilarPairs], pa.Table],
) -> pa.Table:
    sets = _decode_shingle_sets(tile_pair)
    sizes = np.array(list(map(len, sets)))
    tiles = tile_pair["tile"].to_numpy()
    low, high = (tile_pair[side][0].as_py() for side in ("low", "high"))
    left = np.flatnonzero(tiles == low)
    right = np.flatnonzero(tiles == high)

    n_shared = intersection_sizes([sets[i] for i in left], [sets[i] for i in right])
    n_union = sizes[left, None] + sizes[right] - n_shared
    is_similar = scheme.is_similar(n_shared, n_union)
    rows, columns = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    return report(
        tile_pair,
        _SimilarPairs(
            left[rows], right[columns], n_shared[rows, columns] / n_union[rows, columns]
        ),
    )


def _list_pairs(tile_pair: pa.Table, links: _SimilarPairs) -> pa.Table:
    ids = tile_pair["doc_id"]
    return pa.table(
        {
            "one": ids.take(links.left),
            "other": ids.take(links.right),
            "similarity": links.similarity,
        }
    )


def _summarise_links(tile_pair: pa.Table, links: _SimilarPairs) -> pa.Table:
    """Return each matched set's local component root (smallest node) and matched document count."""
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    node_order = np.argsort(nodes)
    counts = np.zeros_like(copies)
    roots = np.argsort(node_order)
    directions = (links.left, links.right), (links.right, links.left)
    for src, dst in directions:
        np.add.at(counts, src, copies[dst])
    while (roots[links.left] != roots[links.right]).any():
        for src, dst in directions:
            np.minimum.at(roots, src, roots[dst])
        roots = roots[node_order[roots]]
    return pa.table(
        {"node": nodes, "root": nodes[node_order[roots]], "links": counts}
    ).filter(counts > 0)
