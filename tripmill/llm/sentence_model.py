"""Sentence-level toxicity model trained on document-level labels (Viola, Platt and Zhang, 2005).

A sentence's score is a logistic function of the weights of its features (cues): words, prefixes
and suffixes. A document is toxic if any of its sentences is, so its score is the noisy-OR of the
sentence scores. Weights are non-negative and a sentence with no features scores 0, so no amount of
benign text can mask a toxic sentence or accumulate into a false positive.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.tasks import Words, lengths_to_offsets, expand_runs

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
_PREFIX_LENGTHS = range(2, 9)
_SUFFIX_LENGTHS = range(3, 6)

# Baseline log-odds of a sentence before feature weights are added.
_BIAS = -4.0
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.15


def extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and features, e.g. ``<word>``, ``<wo``, ``ord>``."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), _PUNCTUATION)
    delimited = pc.binary_join_element_wise("<", normalized, ">", "")
    lengths = pc.utf8_length(normalized).to_numpy()
    slice_specs = [
        (1, 0, None),
        *((n, 0, n + 1) for n in _PREFIX_LENGTHS),
        *((n, -n - 1, None) for n in _SUFFIX_LENGTHS),
    ]
    word_indices = [
        np.flatnonzero(lengths >= min_length) for min_length, _, _ in slice_specs
    ]
    features = [
        pc.utf8_slice_codeunits(delimited.take(indices), start, stop or 2**31 - 1)
        for indices, (_, start, stop) in zip(word_indices, slice_specs)
    ]
    return np.concatenate(word_indices), pa.concat_arrays(features)


class Sentences(NamedTuple):
    """Flattened sentences of a batch: document ``i`` spans ``texts[bounds[i]:bounds[i + 1]]``."""

    texts: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts at line breaks and at spaces that follow ``.``, ``?`` or ``!``."""
        texts = texts.fill_null("")
        for terminator in ".?!":
            texts = pc.replace_substring(texts, f"{terminator} ", f"{terminator}\n")
        split = pc.split_pattern(texts, "\n")
        return cls(
            split.flatten(), lengths_to_offsets(pc.list_value_length(split).to_numpy())
        )

    def owners(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return the document index of each given sentence."""
        return np.searchsorted(self.bounds, sentence_ids, "right") - 1

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's start and end offsets in its document, in code points."""
        starts = lengths_to_offsets(pc.utf8_length(self.texts).to_numpy() + 1)
        doc_starts = starts[self.bounds[self.owners(sentence_ids)]]
        return (
            starts[sentence_ids] - doc_starts,
            starts[sentence_ids + 1] - 1 - doc_starts,
        )

    def occurrences(self, known_features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature index of each known feature occurrence, in text order."""
        words = Words.of(self.texts)
        word_indices, features = extract_features(words.vocabulary)
        feature_ids = pc.index_in(features, known_features).fill_null(-1).to_numpy()
        matches = np.flatnonzero(feature_ids >= 0)
        matches = matches[np.argsort(word_indices[matches], kind="stable")]
        match_counts = np.bincount(
            word_indices[matches], minlength=len(words.vocabulary)
        )

        positions = np.flatnonzero((match_counts > 0)[words.codes])
        run_ids, ranks = expand_runs(match_counts[words.codes[positions]])
        sentence_ids = np.searchsorted(words.bounds, positions, "right") - 1
        return (
            sentence_ids[run_ids],
            feature_ids[matches][
                lengths_to_offsets(match_counts)[words.codes[positions]][run_ids]
                + ranks
            ],
        )


class SentenceBags(NamedTuple):
    """Labelled training documents, represented by the feature occurrences in their sentences."""

    is_toxic: np.ndarray
    weights: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_occurrence: np.ndarray
    cue_of_occurrence: np.ndarray


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return -log(1 - score) per sentence, which turns the noisy-OR into a sum."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class SentenceModel:
    """Noisy-OR model with per-feature weights and a ``leak`` term, a document's baseline hazard."""

    weights: dict[str, float]
    leak: float

    @classmethod
    def fit(
        cls, cues: list[str], penalties: np.ndarray, bags: SentenceBags
    ) -> "SentenceModel":
        """Fit by maximum likelihood with a per-feature L1 penalty, using projected Adam."""
        if not bags.is_toxic.any():
            return cls({}, 0.0)
        n_sentences = len(bags.document_of_sentence)
        n_documents = len(bags.is_toxic)
        # The last parameter is log(leak).
        parameters = np.append(np.ones(len(cues)), np.log(0.01))
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        for step in range(1, _TRAINING_STEPS + 1):
            leak = np.exp(parameters[-1])
            evidence = np.bincount(
                bags.sentence_of_occurrence,
                parameters[bags.cue_of_occurrence],
                n_sentences,
            )
            hazard = leak + np.bincount(
                bags.document_of_sentence, _hazard(evidence), n_documents
            )
            grad_hazard = bags.weights * np.where(
                bags.is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
            )
            grad_evidence = grad_hazard[bags.document_of_sentence] / (
                1 + np.exp(-_BIAS - evidence)
            )
            grad_weights = np.bincount(
                bags.cue_of_occurrence,
                grad_evidence[bags.sentence_of_occurrence],
                len(cues),
            )
            gradient = np.append(grad_weights + penalties, leak * grad_hazard.sum() - 1)

            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
            )
            parameters -= (
                _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS)) * direction
            )
            parameters[:-1] = parameters[:-1].clip(0)
        weights = {
            feature: weight
            for feature, weight in zip(cues, parameters.tolist())
            if weight
        }
        return cls(weights, float(np.exp(parameters[-1])))

    def score(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return document-level and sentence-level toxicity scores."""
        sentence_ids, feature_ids = sentences.occurrences(
            pa.array(list(self.weights), pa.string())
        )
        weights = np.array(list(self.weights.values()))
        hazards = _hazard(
            np.bincount(sentence_ids, weights[feature_ids], len(sentences.texts))
        )
        doc_hazards = self.leak + np.add.reduceat(hazards, sentences.bounds[:-1])
        return -np.expm1(-doc_hazards), -np.expm1(-hazards)
