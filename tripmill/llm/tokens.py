"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

In DataFrames, a text's token ids are stored as one binary value of little-endian uint32 integers.
"""

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripmill.llm.tasks import Batches, Words, slice_text_batches

TOKEN_ID = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Each Python worker caches the token ids of roughly the first million distinct words it sees.
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_MEMORY_BYTES = 36 * 2**20
_TEXTS_PER_CALL = 2_000
# A tokenizer is assumed to ignore whitespace if this text encodes the same whole and word by word.
_PROBE_TEXT = " One  two\tthree\n\nit's 42, (x)\r\n\x0bÉté\x0c- end. "


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size is independent of the corpus."""
    with open(path or default_vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation.

    If the tokenizer ignores whitespace, a text's token ids are the concatenation of its words' ids.
    Each distinct word is then encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self.by_word = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, treating nulls as empty strings."""
        if not self.by_word:
            encoded = self._encode(texts.fill_null("").to_pylist())
            return [np.frombuffer(ids, np.uint32) for ids in encoded]
        words = Words.of(texts)
        encoded_words = self._encode_words(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        _, byte_offsets, data = encoded_words.buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.bounds] // TOKEN_ID.itemsize
        )
        ids = np.frombuffer(data, np.uint32, token_offsets[-1])
        return [ids[start:end] for start, end in pairwise(token_offsets.tolist())]

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, using the cache where possible."""
        indices = pc.index_in(self._known["word"], vocabulary)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(vocabulary)), cache_hits, assume_unique=True
        )
        words = vocabulary.take(cache_misses)
        new_entries = pa.table(
            [words, self._encode(words.to_pylist())], schema=_WORD_CACHE_SCHEMA
        )
        ids = pa.concat_tables([self._known.filter(indices.is_valid()), new_entries])[
            "ids"
        ]
        if (
            len(cache_misses)
            and self._known.nbytes + new_entries.nbytes <= _MEMORY_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.combine_chunks().take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(tokenizer_json)


def encode_documents(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's ``doc_id`` and the token ids of its ``text``, with ``end_id`` appended."""
    end_token = np.array([end_id], TOKEN_ID)
    for batch in slice_text_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield doc_id, np.concatenate([ids, end_token], dtype=TOKEN_ID)
