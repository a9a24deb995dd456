"""Tests for the Jaccard join against a brute-force reference, and for its underlying invariants."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    make_documents,
    random_text,
    read_parquet_rows,
    with_extra_columns,
    random_words,
)
from tripmill.llm import near_duplicates, queries, shared_signatures
from tripmill.llm.components import connected_components
from tripmill.llm.near_duplicates import JaccardJoin
from tripmill.llm.partenum import PartEnum, majority_set, intersection_sizes
from tripmill.llm.tasks import map_groups


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


class BruteForceJaccardJoin:
    """Reference join that finds links and groups by comparing all row pairs sharing a shingle."""

    def __init__(self, rows: list[tuple], width: int, percent: int) -> None:
        self.ids = [row[0] for row in rows]
        self.sets = [reference_shingles(row[1], width) for row in rows]
        inverted_index = defaultdict(list)
        for position, shingles in enumerate(self.sets):
            for shingle in shingles:
                inverted_index[shingle].append(position)
        overlaps = Counter(
            pair
            for positions in inverted_index.values()
            for pair in combinations(positions, 2)
        )
        union_sizes = {
            (a, b): len(self.sets[a]) + len(self.sets[b]) - n
            for (a, b), n in overlaps.items()
        }
        self.links = {
            pair: n / union_sizes[pair]
            for pair, n in overlaps.items()
            if 100 * n >= percent * union_sizes[pair]
        }
        self.group_of = [{position} for position in range(len(rows))]
        for a, b in self.links:
            if self.group_of[a] is not self.group_of[b]:
                merged = self.group_of[a] | self.group_of[b]
                for position in merged:
                    self.group_of[position] = merged

    def leader(self, positions) -> int:
        return min(
            positions,
            key=lambda position: (
                self.ids[position] is None,
                self.ids[position] or 0,
                position,
            ),
        )

    def groups(self) -> list[tuple]:
        degrees = Counter(position for pair in self.links for position in pair)
        return [
            (
                doc_id,
                len(self.sets[i]),
                self.ids[self.leader(self.group_of[i])],
                degrees[i],
            )
            for i, doc_id in enumerate(self.ids)
        ]


def mutate_text(original: list[str], num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    mutated = list(original)
    for new_word in random_words(num_edits, seed):
        position = rng.randrange(len(mutated))
        mutated[position : position + rng.randint(0, 2)] = [new_word] * rng.randint(
            0, 1
        )
    return " ".join(mutated)


def make_near_duplicate_corpus() -> list[tuple]:
    chain_words = random_words(400, "chain")
    shared_passage = random_text(70, "shared passage")
    texts = [
        *(
            mutate_text(random_words(150, "crowd"), seed % 5, seed)
            for seed in range(150)
        ),
        *(
            mutate_text(random_words(size, size), size // 60 + seed % 3, seed)
            for size in range(3, 400, 9)
            for seed in range(3)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)),
        *(f"{shared_passage} {random_text(seed, seed)}" for seed in range(60)),
        *[
            random_text(44, "on the limit"),
            random_text(54, "on the limit"),
            random_text(43, "under"),
            random_text(54, "under"),
        ],
        *["Two words", "two\tWORDS", "two words more", "É", "é", "", "", None],
        random_text(59_000, "long"),
    ]
    return [
        *make_documents(texts),
        *EDGE_CASE_DOCUMENTS,
        make_document(None, random_text(30, "repeated row")),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = BruteForceJaccardJoin(
        read_parquet_rows(sample_dir, "documents"), width=4, percent=85
    ).groups()
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, sample_dir)), expected
    )


def test_small_tiles_match_brute_force_on_clusters_chains_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 20)
    rows = make_near_duplicate_corpus()
    reference = BruteForceJaccardJoin(rows, width=5, percent=80)
    join = JaccardJoin(make_documents_df(spark, rows))
    assert 0.8 in reference.links.values() and len(reference.links) > 1_000
    assert_same_rows(collect_rows(join.groups()), reference.groups())

    representatives = {reference.leader(group) for group in reference.group_of}
    assert_same_rows(
        collect_rows(join.deduplicated()),
        with_extra_columns(rows[position] for position in representatives),
    )

    canonical_ids = {
        shingles: reference.ids[
            reference.leader(
                i for i, other in enumerate(reference.sets) if other == shingles
            )
        ]
        for shingles in reference.sets
    }
    expected_pairs = {
        (
            *sorted(
                [canonical_ids[reference.sets[a]], canonical_ids[reference.sets[b]]]
            ),
            similarity,
        )
        for (a, b), similarity in reference.links.items()
        if similarity < 1
    }
    assert_same_rows(collect_rows(join.pairs()), expected_pairs)


def test_large_cluster_shuffles_each_set_to_few_tasks(spark, monkeypatch):
    shuffled_row_counts = []

    def map_groups_spy(rows, *args):
        shuffled_row_counts.append(rows.count())
        return map_groups(rows, *args)

    monkeypatch.setattr(near_duplicates, "TILE_SETS", 10)
    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    body = random_text(100, "body")
    duplicates = [f"{body} {random_text(1, seed)}" for seed in range(1_000)]
    # The first outlier matches all duplicates, the second only the first, and the third nothing.
    outliers = [
        f"{body} {suffix}"
        for suffix in (random_text(20, "a"), random_text(40, "a"), random_text(30, "b"))
    ]
    join = JaccardJoin(make_documents_df(spark, make_documents(duplicates + outliers)))
    assert sorted(row.doc_id for row in join.deduplicated().collect()) == [0, 1_002]
    # Comparing all 100 tiles pairwise would shuffle each set 100 times.
    assert sum(shuffled_row_counts) < 10 * len(duplicates)

    shuffled_row_counts.clear()
    expected = [(doc_id, 0, 1_000) for doc_id in range(1_000)]
    expected += [(1_000, 0, 1_001), (1_001, 0, 1), (1_002, 1_002, 0)]
    assert_same_rows(collect_rows(join.groups().drop("n_shingles")), expected)
    assert sum(shuffled_row_counts) < 10 * len(duplicates)


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20"])
def test_central_sets_are_pairwise_similar(threshold):
    scheme = PartEnum(Fraction(threshold))
    rng = np.random.default_rng(6)
    original = np.arange(90, dtype=np.uint64)

    def make_near_duplicate() -> np.ndarray:
        subset = rng.permutation(original)[rng.integers(25) :]
        return np.union1d(
            subset, rng.integers(2**64, size=rng.integers(25), dtype=np.uint64)
        )

    sets = [make_near_duplicate() for _ in range(1_500)]
    sizes = np.array(list(map(len, sets)))
    center, center_overlaps = majority_set(sets)
    assert center.tolist() == original.tolist()
    assert center_overlaps.tolist() == [
        len(np.intersect1d(shingles, original)) for shingles in sets
    ]

    central_indices = np.flatnonzero(
        scheme.is_central(center_overlaps, sizes, len(center))
    )
    central_sets = [sets[position] for position in central_indices]
    overlaps = intersection_sizes(central_sets, central_sets)
    union_sizes = sizes[central_indices, None] + sizes[central_indices] - overlaps
    assert scheme.is_similar(overlaps, union_sizes).all()
    # The bound is nearly tight: the least similar pair is close to the threshold.
    assert (overlaps / union_sizes).min() < scheme.threshold + 0.02


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.groups().isEmpty() and join.deduplicated().isEmpty()


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
@pytest.mark.parametrize(
    "layout", [{}, {"spare": 0}, {"cells": 5, "left_out": 2, "band_ratio": 1.1}]
)
def test_pairs_at_threshold_share_guaranteed_number_of_signatures(threshold, layout):
    scheme = PartEnum(Fraction(threshold), **layout)
    rng = np.random.default_rng(5)
    for union_size in [*range(1, 200), 1_000, 5_000]:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        num_differing = int(union_size * (1 - scheme.threshold))
        num_left_only = rng.integers(num_differing + 1)
        sets = [
            elements[: union_size - num_differing + num_left_only],
            np.delete(
                elements,
                slice(
                    union_size - num_differing,
                    union_size - num_differing + num_left_only,
                ),
            ),
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        band_set_ids, bands = scheme.bands(sizes)
        common_bands = np.repeat(
            np.intersect1d(bands[band_set_ids == 0], bands[band_set_ids == 1])[0], 2
        )
        signatures, set_ids = scheme.signatures(sets, common_bands)
        common_signatures = np.intersect1d(
            signatures[set_ids == 0], signatures[set_ids == 1]
        )
        assert (
            len(common_signatures)
            >= scheme.shared_at_least(sizes, common_bands).max()
            >= 1
        )


def test_intersection_sizes_count_frequent_and_rare_shingles():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.zipf(1.2, 80).astype(np.uint64)) for _ in range(150)]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[60:]] for left in sets[:60]
    ]
    assert intersection_sizes(sets[:60], sets[60:]).tolist() == expected


def test_hot_signature_does_not_skew_blocks():
    rng = np.random.default_rng(4)
    block_loads = Counter()
    for _ in range(200):
        signatures = rng.integers(2**64, size=900, dtype=np.uint64)
        signatures[::3] = 7
        block_loads.update(
            shared_signatures._route_signatures(signatures, 20)[1].tolist()
        )
    assert max(block_loads.values()) < 1.5 * block_loads.total() / 20


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((199, n) for n in range(100, 199)),
        (-1, -1),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        [-1],
        list(range(61)),
        list(range(100, 200)),
    ]
