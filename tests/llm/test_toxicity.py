"""Tests for toxicity scoring on held-out labels. The insults are made-up nonsense words."""

import math
import random
import zlib

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    random_text,
    read_parquet_rows,
)
from tripmill.llm import queries, toxicity
from tripmill.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ["snorgle", "blarfing", "blarfed", "blarfs"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def make_labelled_texts() -> list[tuple[str, int]]:
    rng, examples = random.Random(1), []
    vocabulary = random_text(300, "vocabulary").split()
    for index in range(400):
        sentences = [rng.choices(vocabulary, k=8) for _ in range(rng.randint(2, 12))]
        if index % 5 == 0:
            rng.choice(sentences)[3] = rng.choice(INSULTS)
        examples.append((". ".join(map(" ".join, sentences)), int(index % 5 == 0)))
    return examples


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*make_labelled_texts())
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
        (9002, 0),
        (9004, 0),
        (9007, 0),
        (12345, 1),
    ]
    return (
        make_documents_df(spark, make_documents(texts) + EDGE_CASE_DOCUMENTS),
        make_labels_df(spark, [*enumerate(labels), *edge_case_labels]),
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(scores) == len(read_parquet_rows(sample_dir, "documents"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = {
        doc_id: is_toxic
        for doc_id, _, is_toxic in read_parquet_rows(sample_dir, "labels")
    }
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) > 0.6
    assert (
        np.mean([row.predicted for row in eval_rows if not labels[row.doc_id]]) < 0.03
    )


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    benign_text = ". ".join(
        text for text, is_toxic in make_labelled_texts() if not is_toxic
    )
    toxic_sentences = ["What a SNORGLE!", "It was (blarfy), I say."]
    text = f"Héllo 😀. {toxic_sentences[0]} {benign_text}\n{toxic_sentences[1]} Bye"
    scored = {
        row.doc_id: row
        for row in score_toxicity(
            make_documents_df(spark, make_documents([text, benign_text])), model
        ).collect()
    }

    assert [
        text[span.start : span.end] for span in scored[0].offending
    ] == toxic_sentences
    benign_probability = math.prod(
        1 - span.score for span in scored[0].offending
    ) * math.exp(-model.leak)
    assert (
        scored[0].score == pytest.approx(1 - benign_probability, abs=1e-3)
        and scored[0].predicted == 1
    )
    assert scored[1].score < 0.05 and scored[1].offending == []


def test_edge_case_documents_are_scored_and_empty_texts_get_baseline_score(
    spark, model
):
    scored_df = score_toxicity(make_documents_df(spark, EDGE_CASE_DOCUMENTS), model)
    assert_same_rows(
        collect_rows(scored_df.select("doc_id")),
        [row[:1] for row in EDGE_CASE_DOCUMENTS],
    )
    empty_text_df = (
        scored_df.filter("doc_id IN (9001, 9002, 9003)").drop("doc_id").distinct()
    )
    assert_same_rows(collect_rows(empty_text_df), [(1 - math.exp(-model.leak), 0, [])])
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_sample_respects_limits_and_weights_sum_to_class_sizes(training):
    sample = toxicity._sample_documents(
        *training, max_documents=30, max_bytes=10_000
    ).collect()
    for is_toxic, class_size in {True: 80, False: 324}.items():
        class_rows = [row for row in sample if row.toxic == is_toxic]
        assert (
            len(class_rows) <= 30
            and sum(len(row.text or "") for row in class_rows) <= 10_000
        )
        assert sum(row.weight for row in class_rows) == pytest.approx(class_size)


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(0, 1), (1, 1)], 1)])
def test_predictions_are_constant_when_a_class_is_missing(spark, labels, predicted):
    documents_df = make_documents_df(
        spark, make_documents(["one text", "another text", None])
    )
    scored_df = score_toxicity(
        documents_df, train_toxicity_model(documents_df, make_labels_df(spark, labels))
    )
    assert collect_rows(scored_df.select("predicted")) == [(predicted,)] * 3
