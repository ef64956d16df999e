"""Arrow stream files of fixed-length token sequences that a trainer can memory-map.

Token ids are concatenated in ascending ``doc_id`` order and split into sequences. Row schema:

``input_ids``       fixed-size list of the narrowest unsigned type that fits the vocabulary
``attention_mask``  fixed-size list of booleans, false for the padding at the end of a file
``doc_ids``         ids of the documents that start in this sequence
``doc_starts``      start positions of those documents within the sequence
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlake.llm import filesets
from cartlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from cartlake.llm.columns import sanitize_text
from cartlake.llm.pieces import PieceCache, RaggedArray
from cartlake.llm.tasks import SLICE_BYTES, Batches, map_batches
from cartlake.llm.vocabulary import Vocabulary, broadcast_definition
from cartlake.operators.ranking import running_sums
from cartlake.sources import files
from cartlake.sources.scratch import materialize

_PADDING_ID = 0
_MANIFEST_SCHEMA = "file string, n_sequences bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"

# A chunk of consecutive documents: (doc_ids, concatenated token ids, document boundary offsets).
Documents = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    n_files: int | None = None,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new ``folder``.

    Null or empty text produces only ``end_id``, and long texts span multiple sequences. Rows with
    a duplicate ``doc_id`` are all written, in deterministic order; null ids sort first. Other
    columns are ignored, and empty input produces an empty manifest.

    Args:
        n_files: Number of ``doc_id`` range partitions. Left to adaptive query execution by default.

    Returns:
        The manifest: ``file``, ``n_sequences``, ``n_tokens``, and ``start``, the total number of
        tokens in all preceding files.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "sequence_length must be positive and end_id must not be negative"
        )
    spark = docs.sparkSession
    definition = broadcast_definition(spark, tokenizer_path)
    vocabulary = Vocabulary(definition.value)
    id_dtype = np.min_scalar_type(
        max(end_id, *(vocabulary.ids | vocabulary.special_ids).values())
    )
    folder_uri = filesets.prepare_output_folder(spark, folder)

    def encode_batches(batches: Batches) -> Iterator[Documents]:
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], SLICE_BYTES):
                ids, offsets = _get_cached_encoder(definition.value)(
                    batch["text"][row_slice]
                )
                ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
                yield batch["doc_id"][row_slice], ids_with_eos, offsets + np.arange(
                    len(offsets)
                )

    def write_partition(batches: Batches) -> Batches:
        return _write_file(
            folder_uri,
            _pack_sequences(encode_batches(batches), sequence_length, id_dtype),
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    # Including the text hash lets a skewed doc_id be split across range partitions.
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = texts.repartitionByRange(*([n_files] if n_files else []), *sort_keys)
    file_stats = materialize(
        map_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            write_partition,
            _MANIFEST_SCHEMA,
        )
    )
    cumulative_stats = running_sums(
        file_stats, [], ["file"], {"end": F.col("n_tokens")}
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    return filesets.commit_manifest(
        cumulative_stats.select(*file_stats.columns, start), folder
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents back from token files, with one task per file.

    Returns:
        ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and
        ``token_bytes`` (its token ids as little-endian unsigned 32-bit integers).
    """
    folder_uri = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            for doc_ids, ids, offsets in _unpack_sequences(
                _read_batches(f"{folder_uri}/{entry['file']}")
            ):
                columns = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_bytes": to_binary_array(ids.astype("<u4"), offsets).cast(
                        pa.binary()
                    ),
                }
                yield pa.record_batch(columns)
                start += len(ids)

    manifest = filesets.repartition_by_file(filesets.manifest(spark, folder))
    return map_batches(manifest, read_partition, _DOCUMENT_SCHEMA)


class TokenFile:
    """Random access to the sequences in one file. Token id reads are zero-copy for mounted files."""

    def __init__(self, path: str):
        self._batches = list(_read_batches(path))
        self._first_rows = lengths_to_offsets(
            [batch.num_rows for batch in self._batches]
        )

    def __len__(self) -> int:
        return int(self._first_rows[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of one sequence's token ids and bit-packed attention mask."""
        index = range(len(self))[index]
        batch_index = np.searchsorted(self._first_rows, index, "right") - 1
        batch = self._batches[batch_index]
        row = index - self._first_rows[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _pack_sequences(
    chunks: Iterable[Documents], sequence_length: int, id_dtype: np.dtype
) -> Batches:
    """Pack token ids into fixed-length sequences, carrying each chunk's remainder into the next."""
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, id_dtype)
    starts = np.empty(0, np.int64)
    for chunk_doc_ids, chunk_token_ids, offsets in chunks:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        starts = np.concatenate([starts, len(ids) + offsets[:-1]])
        ids = np.concatenate([ids, chunk_token_ids])
        if n_packed := len(ids) - len(ids) % sequence_length:
            n_docs = np.searchsorted(starts, n_packed)
            yield _build_sequence_batch(
                doc_ids[:n_docs], ids[:n_packed], starts[:n_docs], sequence_length
            )
            doc_ids = doc_ids[n_docs:]
            ids = ids[n_packed:]
            starts = starts[n_docs:] - n_packed
    if len(ids):
        yield _build_sequence_batch(doc_ids, ids, starts, sequence_length)


def _build_sequence_batch(
    doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padded_ids = np.pad(
        ids, (0, -len(ids) % sequence_length), constant_values=_PADDING_ID
    )
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded_ids) - len(ids)))
    list_offsets = np.searchsorted(
        starts, np.arange(0, len(padded_ids) + 1, sequence_length)
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_starts": to_list_array(
                (starts % sequence_length).astype(np.int32), list_offsets
            ),
        }
    )


def _write_file(folder: str, batches: Batches) -> Batches:
    """Write the batches to one file and yield its manifest entry. Empty input writes nothing."""
    if (first_batch := next(batches, None)) is None:
        return
    entry = {
        "file": filesets.make_unique_file_name(".arrows"),
        "n_sequences": 0,
        "n_tokens": 0,
    }
    with filesets.create(f"{folder}/{entry['file']}") as sink:
        with pa.ipc.new_stream(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                entry["n_sequences"] += batch.num_rows
                entry["n_tokens"] += batch["attention_mask"].flatten().true_count
    yield pa.RecordBatch.from_pylist([entry])


def _read_batches(path: str) -> Batches:
    with filesets.open_file(path) as source:
        yield from pa.ipc.open_stream(source)


def _unpack_sequences(batches: Batches) -> Iterator[Documents]:
    """Invert ``_pack_sequences``. A document is emitted once the next one starts or the file ends."""
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, np.uint8)
    starts = np.empty(0, np.int64)
    for batch in batches:
        sequence_length = batch["input_ids"].type.list_size
        doc_starts = batch["doc_starts"]
        batch_offsets = (
            doc_starts.value_parent_indices().to_numpy() * sequence_length
            + doc_starts.flatten().to_numpy()
        )
        n_tokens = batch["attention_mask"].flatten().true_count
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        starts = np.concatenate([starts, len(ids) + batch_offsets])
        ids = np.concatenate([ids, batch["input_ids"].flatten().to_numpy()[:n_tokens]])
        yield doc_ids[:-1], ids[: starts[-1]], starts
        doc_ids = doc_ids[-1:]
        ids = ids[starts[-1] :]
        starts = np.zeros(1, np.int64)
    if len(doc_ids):
        yield doc_ids, ids, np.array([0, len(ids)])


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> PieceCache:
    """Return an encoder, cached per worker so its piece cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> RaggedArray:
        ids = [
            tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )

    return PieceCache(encode_pieces)
