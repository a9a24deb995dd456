"""Toxicity scoring and toxic sentence detection using multiple-instance learning.

Labels are document-level only. Spark takes a bounded sample of the labelled documents, selects the
features (cues) that are strongly enriched in the toxic class, and converts each document to a bag
of per-sentence features. A noisy-or model is fitted to those bags. Scoring is a single scan with no
shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.sentence_model import (
    SentenceBags,
    SentenceModel,
    Sentences,
    extract_features,
)
from tripmill.llm.tasks import Batches, Words, map_batches, slice_text_batches
from tripmill.sources.workspace import materialize_as_parquet

# Training sample limits, applied separately to the toxic and clean classes.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 24 * 2**20

MAX_FEATURES = 4_096
# Feature selection thresholds: toxic-to-clean frequency ratio and log-likelihood ratio.
MIN_ENRICHMENT = 4.0
MIN_LOG_LIKELIHOOD_RATIO = 6.0
REGULARIZATION_PENALTY = 0.3

THRESHOLD = 0.5


def _sample_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts by hash, with the inverse sampling rate as ``weight``."""
    labels_by_doc = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(
        (F.max(F.col("toxic").cast("int")) == 1).alias("toxic")
    )
    texts = documents.select(
        "doc_id", F.col("text").cast("string"), F.xxhash64("text").alias("draw")
    )
    labelled = materialize_as_parquet(
        texts.select(
            "doc_id", "draw", F.zeroifnull(F.octet_length("text")).alias("size")
        )
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic")),
        "labelled-texts",
    )

    def sample_class(is_toxic: bool) -> DataFrame:
        class_rows = labelled.filter(F.col("toxic") == is_toxic)
        candidates = (
            class_rows.filter(F.col("size") <= max_bytes)
            .orderBy("draw")
            .limit(max_documents)
        )
        # These unpartitioned windows process at most max_documents rows.
        cumulative = candidates.withColumn(
            "bytes", F.sum("size").over(Window.orderBy("draw"))
        )
        weight = class_rows.count() / F.count("*").over(Window.partitionBy())
        return cumulative.filter(F.col("bytes") <= max_bytes).select(
            "draw", "toxic", weight.alias("weight")
        )

    sampled_keys = F.broadcast(sample_class(True).union(sample_class(False)))
    return (
        texts.join(sampled_keys, "draw")
        .select("draw", "toxic", "weight", "text")
        .dropDuplicates(["draw"])
    )


def _count_features(batches: Batches) -> Batches:
    """Count distinct (word, document) pairs per feature and class. A null cue holds the totals."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        token_doc_ids = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
        pairs = pa.array(
            words.codes.astype(np.int64) * batch.num_rows + token_doc_ids
        ).unique()
        word_ids, doc_ids = np.divmod(pairs.to_numpy(), batch.num_rows)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_ids]
        feature_word_ids, features = extract_features(words.vocabulary)
        encoded = features.dictionary_encode()
        counts = {}
        for label, class_word_ids in {
            "toxic": word_ids[is_toxic],
            "clean": word_ids[~is_toxic],
        }.items():
            word_counts = np.bincount(class_word_ids, minlength=len(words.vocabulary))
            feature_counts = np.bincount(
                encoded.indices.to_numpy(), word_counts[feature_word_ids]
            )
            counts[label] = np.append(feature_counts, len(class_word_ids)).astype(
                np.int64
            )
        yield pa.record_batch(
            {
                "cue": pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.string())]),
                **counts,
            }
        )


def _select_features(sample: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the top features enriched in toxic documents, with their log-likelihood ratios."""
    batch_counts = map_batches(
        sample, _count_features, "cue string, toxic long, clean long"
    )
    sums = batch_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = materialize_as_parquet(
        sums.filter((F.col("toxic") > 1) | F.isnull("cue")), "cue-counts"
    )
    totals = counts.filter(F.isnull("cue")).first()
    if not (totals and totals.toxic and totals.clean):
        return {}

    def log_likelihood_term(label: str):
        expected = (
            (F.col("toxic") + F.col("clean"))
            * totals[label]
            / (totals.toxic + totals.clean)
        )
        return F.zeroifnull(F.col(label) * F.log(F.col(label) / expected))

    is_enriched = (
        F.col("toxic") / totals.toxic >= MIN_ENRICHMENT * F.col("clean") / totals.clean
    )
    scored = counts.filter(is_enriched).select(
        "cue",
        (log_likelihood_term("toxic") + log_likelihood_term("clean")).alias("evidence"),
    )
    ranked = scored.filter(F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO).orderBy(
        F.desc("evidence"), "cue"
    )
    return dict(ranked.limit(max_cues).collect())


def _featurize_batches(batches: Batches, cues: list[str]) -> Batches:
    for batch in slice_text_batches(batches):
        sentences = Sentences.of(batch["text"])
        sentence_ids, feature_ids = sentences.occurrences(pa.array(cues, pa.string()))
        offsets = np.searchsorted(sentence_ids, sentences.bounds).astype(np.int32)
        featurized = batch.select(["draw", "toxic", "weight"])
        for name, values in {"sentences": sentence_ids, "cues": feature_ids}.items():
            featurized = featurized.append_column(
                name, pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            )
        yield featurized


def _collect_bags(sample: DataFrame, cues: list[str]) -> SentenceBags:
    schema = (
        "draw long, toxic boolean, weight double, sentences array<int>, cues array<int>"
    )
    bags = (
        map_batches(sample, partial(_featurize_batches, cues=cues), schema)
        .toArrow()
        .sort_by("draw")
    )
    sentences = bags["sentences"].combine_chunks()
    features = bags["cues"].combine_chunks()
    sentence_keys = (
        sentences.value_parent_indices().to_numpy() << 32
        | sentences.flatten().to_numpy()
    )
    unique_keys, sentence_ids = np.unique(sentence_keys, return_inverse=True)
    labels_and_weights = bags["toxic"].to_numpy(), bags["weight"].to_numpy()
    return SentenceBags(
        *labels_and_weights,
        unique_keys >> 32,
        sentence_ids,
        features.flatten().to_numpy(),
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    max_cues: int = MAX_FEATURES,
    penalty: float = REGULARIZATION_PENALTY,
) -> SentenceModel:
    """Train a sentence-level model from ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Each class is sampled down to at most ``sample_documents`` whole texts and ``sample_bytes`` in
    total, then reweighted to its original size. The model uses only the text and has at most
    ``max_cues`` features, with ties broken lexicographically.

    Null labels and ids are ignored. Identical texts are deduplicated and treated as toxic if any
    copy is labelled toxic. With no toxic examples, the model scores everything 0.
    """
    sample = materialize_as_parquet(
        _sample_documents(documents, labels, sample_documents, sample_bytes),
        "toxicity-sample",
    )
    feature_scores = _select_features(sample, max_cues)
    cues = list(feature_scores)
    # Among features that explain the same documents, favour the higher log-likelihood ratio.
    penalties = penalty * (
        1 + MIN_LOG_LIKELIHOOD_RATIO / np.array(list(feature_scores.values()))
    )
    return SentenceModel.fit(cues, penalties, _collect_bags(sample, cues))


def _score_batches(batches: Batches, model: SentenceModel) -> Batches:
    for batch in slice_text_batches(batches):
        sentences = Sentences.of(batch["text"])
        scores, sentence_scores = model.score(sentences)
        # If a document is toxic but no sentence reaches the threshold, flag the top-scoring one.
        max_scores = np.maximum.reduceat(sentence_scores, sentences.bounds[:-1])
        thresholds = np.where(
            (scores >= THRESHOLD) & (max_scores > 0),
            np.minimum(max_scores, THRESHOLD),
            THRESHOLD,
        )
        flagged = np.flatnonzero(
            sentence_scores >= np.repeat(thresholds, np.diff(sentences.bounds))
        )
        spans = pa.StructArray.from_arrays(
            [*sentences.spans(flagged), sentence_scores[flagged]],
            ["start", "end", "score"],
        )
        spans_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.bounds).astype(np.int32), spans
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "offending": spans_by_doc}
        )


def score_toxicity(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``offending`` for each document.

    ``predicted`` is 1 when the score is at least 0.5. ``offending`` lists the flagged sentences,
    each with ``start`` and exclusive ``end`` offsets in code points and a ``score``. Null or empty
    text scores the same as text with no matching features, and long text is not truncated. All rows
    are preserved, including duplicates and those with a null id. Empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"
    return map_batches(texts, partial(_score_batches, model=model), schema).select(
        "doc_id",
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )
