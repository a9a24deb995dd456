"""Read and write tokenized training data as Arrow stream files of fixed-length sequences.

Each shard holds a range of documents, concatenated in ascending ``doc_id`` order and split into
sequences. All record batches except the last have the same number of rows. The columns are:

- ``input_ids``: a fixed-size list of token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``attention_mask``: a fixed-size list of booleans, false for padding in a shard's last sequence;
- ``documents``: the ``doc_id``, ``offset`` and ``n_tokens`` of each document starting in the row.

A Parquet manifest lists the shards and their global offsets. It is written last, so its presence
marks the output as complete.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.llm.tasks import (
    MAX_TASKS,
    Batches,
    create_output_folder,
    map_batches,
    open_file,
    publishing,
)
from tripmill.llm.tokens import (
    TOKEN_ID,
    encode_documents,
    encoder_for,
    broadcast_vocabulary,
)
from tripmill.sources.files import qualify_path
from tripmill.sources.workspace import materialize_as_parquet

_MANIFEST = "manifest"
_SHARD_SCHEMA = "shard int, file string, n_sequences long, n_tokens long"
_DOCUMENT_STARTS_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "offset": pa.int32(), "n_tokens": pa.int64()})
)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    *,
    end_id: int,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write shards to a new folder and return the manifest.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Rows with a null ``doc_id`` sort first. Duplicate rows and ids are all written, with a hash of
    the text as the tiebreaker. Empty input produces no shards. Unless ``shards`` is given, the
    shard count follows the session's shuffle settings.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.xxhash64("text").alias("tie"),
        # Allows heavily duplicated rows to be split across shards.
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = ["doc_id", "tie", "origin"]
    repartitioned_df = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    write_partition = partial(
        _write_shard,
        folder=folder,
        vocabulary=broadcast_vocabulary(spark, vocabulary),
        end_id=end_id,
        shape=(sequences_per_batch, sequence_length),
    )
    shard_stats = materialize_as_parquet(
        map_batches(
            repartitioned_df.sortWithinPartitions(*sort_keys),
            write_partition,
            _SHARD_SCHEMA,
        ),
        "shards",
    )

    # An unpartitioned window is fine here: there is only one row per shard file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        "first_sequence": F.zeroifnull(F.sum("n_sequences").over(preceding_shards)),
        "first_token": F.zeroifnull(F.sum("n_tokens").over(preceding_shards)),
    }
    shard_stats.withColumns(offset_columns).write.parquet(f"{folder}/{_MANIFEST}")
    return read_manifest(spark, folder)


def _write_shard(
    batches: Batches,
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    shape: tuple[int, int],
) -> Batches:
    encoder = encoder_for(vocabulary.value)
    id_dtype = np.uint16 if max(encoder.largest_id, end_id) < 2**16 else np.uint32
    sequences = _sequence_batches(
        encode_documents(batches, encoder, end_id), shape, id_dtype
    )
    first_batch = next(sequences, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file = f"shard-{shard_id:06}.arrows"
    n_sequences = 0
    n_tokens = 0
    with publishing(f"{folder}/{file}") as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as stream:
        for batch in chain([first_batch], sequences):
            stream.write_batch(batch)
            n_sequences += batch.num_rows
            n_tokens += batch["attention_mask"].flatten().true_count
    counts = {"n_sequences": [n_sequences], "n_tokens": [n_tokens]}
    yield pa.record_batch(
        {"shard": pa.array([shard_id], pa.int32()), "file": [file], **counts}
    )


def _sequence_batches(
    documents: Iterable[tuple[int | None, np.ndarray]],
    shape: tuple[int, int],
    id_dtype: type,
) -> Batches:
    batch_size, seq_len = shape
    tokens, n_tokens, doc_starts = np.zeros(batch_size * seq_len, id_dtype), 0, {}

    def build_batch() -> pa.RecordBatch:
        n_rows = -(-n_tokens // seq_len)
        mask = np.arange(n_rows * seq_len) < n_tokens
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                tokens[: n_rows * seq_len], seq_len
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "documents": pa.array(
                [doc_starts.get(row, []) for row in range(n_rows)],
                _DOCUMENT_STARTS_TYPE,
            ),
        }
        return pa.record_batch(columns)

    for doc_id, ids in documents:
        doc_starts.setdefault(n_tokens // seq_len, []).append(
            (doc_id, n_tokens % seq_len, len(ids))
        )
        while len(ids):
            chunk = ids[: len(tokens) - n_tokens]
            ids = ids[len(tokens) - n_tokens :]
            tokens[n_tokens : n_tokens + len(chunk)] = chunk
            n_tokens += len(chunk)
            if n_tokens == len(tokens):
                yield build_batch()
                tokens, n_tokens, doc_starts = np.zeros_like(tokens), 0, {}
    if n_tokens:
        yield build_batch()


class TokenShard:
    """Random-access reader for the sequences in one shard, for use in a training data loader.

    Local files are memory-mapped, so opening one reads only the batch headers and the token ids
    are zero-copy views of the file.
    """

    def __init__(self, path: str) -> None:
        self._batches = list(_read_batches(path))
        self._length = sum(batch.num_rows for batch in self._batches)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        batch_index, row = divmod(range(self._length)[index], self._batches[0].num_rows)
        batch = self._batches[batch_index]
        ids = batch["input_ids"][row].values.to_numpy(zero_copy_only=True)
        return ids, batch["attention_mask"][row].values


def _read_batches(path: str) -> Batches:
    with open_file(path) as file:
        yield from pa.ipc.open_stream(file)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, sequence and token counts, and global offsets."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    folder = qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _unpack_documents(
                _read_batches(f"{folder}/{shard['file']}"), shard["first_token"]
            )

    repartitioned_df = manifest.repartition(min(manifest.count(), MAX_TASKS) or 1)
    return map_batches(
        repartitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _unpack_documents(sequences: Iterator[pa.RecordBatch], start: int) -> Batches:
    int_fields = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
    row_type = pa.struct({**int_fields, "ids": pa.binary()})
    pending_docs, buffer = deque(), bytearray()
    for batch in sequences:
        pending_docs.extend(batch["documents"].flatten().to_pylist())
        buffer += batch["input_ids"].flatten().to_numpy().astype(TOKEN_ID).tobytes()
        rows = []
        while pending_docs and (
            n_bytes := pending_docs[0]["n_tokens"] * TOKEN_ID.itemsize
        ) <= len(buffer):
            document = pending_docs.popleft()
            rows.append(
                (document["doc_id"], start, document["n_tokens"], buffer[:n_bytes])
            )
            start += document["n_tokens"]
            del buffer[:n_bytes]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
