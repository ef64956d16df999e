"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002), compared in tiles.

A tile holds distinct fingerprints with the same popcount. Exact Hamming distances are computed
between two tiles unless their popcounts differ by more than the radius.

Popcount pruning alone would leave a third of all pairs to compare, so tiles are built within LSH
buckets (the ``lane`` column). Each fingerprint is split into ``radius + 1`` bands and hashed to one
bucket per band. Fingerprints within the radius agree in at least one band, so no match is missed.
The bucket count grows with the corpus, which keeps the work linear. A skewed bucket is split into
more tiles, which are spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlake.llm.columns import record
from cartlake.llm.row_masks import AddressedRows
from cartlake.llm.tasks import Batches, Columns, map_batches, map_texts
from cartlake.operators.components import find_component_roots
from cartlake.sources.scratch import materialize

_SEED = 42
_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit ``fingerprint``: the bits set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every shingle occurrence counts. Text
    with fewer than ``shingle_words`` words is one shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> Columns:
        contents = texts.cast(pa.binary()).to_pylist()
        packed = b"".join(
            _compute_simhash(content, shingle_words) for content in contents
        )
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return map_texts(docs, fingerprint_batch, "fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. All null or blank texts share a
    component. Duplicate rows are preserved, a null id is used only if the component has no other,
    extra columns are ignored, and empty input yields no rows.
    """
    fingerprint_df, representatives = _find_component_representatives(
        docs, _document_sort_key(), shingle_words, radius
    )
    return fingerprint_df.join(representatives, "fingerprint").select(
        "identity.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` component.

    The row with the smallest ``doc_id`` is kept, with ties broken deterministically. The text is
    read twice and never shuffled. Input that is not a Parquet scan is materialized first.
    """
    table = AddressedRows(docs)
    sort_key = _document_sort_key(
        content=F.xxhash64(F.struct("*").cast("string")), address=table.address
    )
    _, representatives = _find_component_representatives(
        table.rows, sort_key, shingle_words, radius
    )
    return table.keep(representatives.filter("is_root").select("first.address"))


def find_similarity_edges(
    distinct_df: DataFrame, radius: int, bucket_rows: int = 8192, tile_rows: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` that transitively connect all fingerprints within ``radius``.

    Each task emits a spanning tree per component it finds, rather than every matching pair.

    Args:
        distinct_df: Distinct ``fingerprint`` values. Read three times, so it should be cheap.
        bucket_rows, tile_rows: Target sizes. They affect parallelism but not the components.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must be from 0 to {_BITS - 1}")
    buckets_per_band = max(1, math.ceil(distinct_df.count() / bucket_rows))
    bucketed_df = distinct_df.select(
        "fingerprint",
        F.explode(_band_bucket_keys(radius + 1, buckets_per_band)).alias("lane"),
        F.bit_count("fingerprint").alias("ones"),
    )
    tile_counts = materialize(
        bucketed_df.groupBy("lane", "ones").agg(
            F.ceil(F.count("*") / tile_rows).alias("n_parts")
        )
    )
    tiles = materialize(
        bucketed_df.join(tile_counts, ["lane", "ones"])
        .groupBy(
            "lane", "ones", F.pmod(F.xxhash64("fingerprint"), "n_parts").alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    other_join_keys = ["lane", "other_ones", "other_part"]
    pairs = (
        _candidate_tile_pairs(tile_counts, radius)
        .join(tiles, ["lane", "ones", "part"])
        .join(tiles.toDF(*other_join_keys, "other_tile"), other_join_keys)
    )

    def compare_pairs(batches: Batches) -> Batches:
        for batch in batches:
            edge_arrays = (
                _compare_tiles(left, right, radius)
                for left, right in zip(*batch.columns)
            )
            yield pa.record_batch(list(_to_spanning_forest(edge_arrays)), ["a", "b"])

    return map_batches(
        pairs.select("tile", "other_tile"), compare_pairs, "a bigint, b bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_hashes += len(batch)
    return np.packbits(2 * bit_counts > n_hashes).tobytes()


def _document_sort_key(**tie_breakers: Column) -> Column:
    """Build a key that sorts documents by id, nulls last, and then by ``tie_breakers``."""
    doc_id = F.col("doc_id")
    return record(lacks_id=doc_id.isNull(), doc_id=doc_id, **tie_breakers)


def _find_component_representatives(
    docs: DataFrame, sort_key: Column, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return all document fingerprints and the minimum sort key (``first``) of each one's component.

    Fingerprints are deduplicated before comparison. Both DataFrames are materialized so that
    adaptive query execution can split a join between them on a skewed fingerprint.
    """
    hashed_docs = fingerprints(
        docs.select(sort_key.alias("identity"), "text"), shingle_words
    )
    fingerprint_df = materialize(hashed_docs.drop("text"))
    distinct_df = materialize(
        fingerprint_df.groupBy("fingerprint").agg(F.min("identity").alias("own_first"))
    )
    roots = find_component_roots(find_similarity_edges(distinct_df, radius)).toDF(
        "fingerprint", "root"
    )
    min_keys = materialize(
        roots.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("own_first").alias("first"))
    )
    representatives = distinct_df.join(
        roots.join(min_keys, "root"), "fingerprint", "left"
    ).select(
        "fingerprint",
        F.coalesce("first", "own_first").alias("first"),
        (F.coalesce("root", "fingerprint") == F.col("fingerprint")).alias("is_root"),
    )
    return fingerprint_df, materialize(representatives)


def _band_bucket_keys(n_bands: int, buckets_per_band: int) -> Column:
    def hash_band(band: int) -> Column:
        low = _BITS * band // n_bands
        high = _BITS * (band + 1) // n_bands
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", _BITS - high), _BITS - high + low
        )
        return (
            F.pmod(F.xxhash64(F.lit(band), value), F.lit(buckets_per_band)) * n_bands
            + band
        )

    return F.array(*map(hash_band, range(n_bands)))


def _candidate_tile_pairs(tile_counts: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs in each bucket whose popcounts differ by at most ``radius``."""
    popcount, part = F.col("ones"), F.col("part")
    min_other_part = F.when(F.col("other_ones") == popcount, part).otherwise(0)
    return (
        tile_counts.withColumn(
            "other_ones", F.explode(F.sequence(popcount, popcount + radius))
        )
        .join(
            tile_counts.toDF("lane", "other_ones", "n_other_parts"),
            ["lane", "other_ones"],
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .repartition("lane", "ones", "part")
        .withColumn(
            "other_part",
            F.explode(F.sequence(min_other_part, F.col("n_other_parts") - 1)),
        )
    )


def _compare_tiles(
    left: pa.ListScalar, right: pa.ListScalar, radius: int
) -> np.ndarray:
    """Compare all pairs across two tiles and return a spanning forest as a (2, n) edge array."""
    a = left.values.to_numpy()
    b = right.values.to_numpy()
    distances = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64))
    a_indices, b_indices = np.divmod(np.flatnonzero(distances <= radius), len(b))
    return _to_spanning_forest([np.stack([a[a_indices], b[b_indices]])])


def _to_spanning_forest(edge_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce the edges to one per non-root fingerprint, pointing to its component's minimum."""
    edges = np.concatenate([np.empty((2, 0), np.int64), *edge_arrays], axis=1)
    nodes, node_indices = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while np.not_equal(*(endpoint_roots := root[node_indices.reshape(2, -1)])).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
