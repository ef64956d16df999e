import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartlake.llm import queries
from cartlake.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_similarity_edges,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered,
    make_prose,
    sample_texts,
)
from tests.support import to_multiset, get_physical_plan

ALL_BITS = (1 << 64) - 1


def fingerprint_by_hand(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def within_hamming_radius(a, b, radius):
    return ((a ^ b) & ALL_BITS).bit_count() <= radius


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", make_prose(1, 70_000)]
    actual = collect_ordered(fingerprints(make_documents(spark, texts)), "fingerprint")
    assert [value & ALL_BITS for value in actual] == list(
        map(fingerprint_by_hand, texts)
    )


@pytest.mark.parametrize(
    "radius, lane_rows, tile_rows",
    [(0, 100, 10), (2, 20, 2), (2, 8192, 1024), (3, 10_000, 7)],
)
def test_tiled_search_matches_brute_force_components(
    spark, radius, lane_rows, tile_rows
):
    rng = random.Random(radius)
    values = [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(10))]
    while len(values) < 600:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ (flip_mask - (flip_mask >> 63 << 64)))
    nodes = set(values)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in nodes], "fingerprint bigint"
    )

    actual = find_similarity_edges(
        fingerprints_df, radius, lane_rows, tile_rows
    ).collect()
    expected = [
        (a, b) for a in nodes for b in nodes if within_hamming_radius(a, b, radius)
    ]
    assert reference_components(nodes, actual) == reference_components(nodes, expected)


@pytest.fixture
def with_odd_ids(spark):
    text_a = make_prose(1, 4000)
    text_b = make_prose(2, 50)
    text_c = make_prose(3, 50)
    rows = [
        (5, text_a, "kept"),
        (5, text_a, "kept"),
        (9, f"{text_a.upper()} end", "near copy"),
        (None, text_a, "copy without id"),
        (5, text_b, "other text, same id"),
        (None, text_c, "alone without id"),
        (7, None, "first without words"),
        (8, " ", "second without words"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")


def test_components_handle_null_and_duplicate_ids(with_odd_ids, as_if_large):
    components_df = find_near_duplicates(with_odd_ids).select("doc_id", "component_id")
    expected = [(5, 5), (5, 5), (9, 5), (None, 5), (5, 5), (None, None), (7, 7), (8, 7)]
    assert to_multiset(components_df) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_component(with_odd_ids, as_if_large):
    deduplicated_df = drop_near_duplicates(with_odd_ids)
    assert deduplicated_df.dtypes == with_odd_ids.dtypes
    assert sorted(row.fingerprint for row in deduplicated_df.collect()) == [
        "alone without id",
        "first without words",
        "kept",
        "other text, same id",
    ]


def test_deduplication_does_not_shuffle_text(with_odd_ids, as_if_large, capsys):
    assert "Exchange" not in get_physical_plan(
        drop_near_duplicates(with_odd_ids), capsys
    )


def test_many_exact_duplicates_avoid_pairwise_comparison(spark):
    docs = spark.range(150_000).selectExpr(
        "id doc_id", "if(id % 3 = 1, 'same', string(id)) text"
    )
    assert find_near_duplicates(docs).filter("component_id = 1").count() == 50_000


def test_simhash_components_on_sample(spark, sample):
    simhashes = list(map(fingerprint_by_hand, sample_texts(sample)))
    doc_ids = range(len(simhashes))
    edges = [
        (a, b)
        for a in doc_ids
        for b in range(a)
        if within_hamming_radius(simhashes[a], simhashes[b], 2)
    ]
    component_ids = reference_components(doc_ids, edges)
    expected = [
        (f"{simhashes[doc_id]:016x}", component_ids[doc_id]) for doc_id in doc_ids
    ]
    result = queries.simhash_components(spark, sample)
    assert collect_ordered(result, "fingerprint", "component_id") == expected
