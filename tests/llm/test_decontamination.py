import re

import numpy as np
import pytest

from cartlake.llm.decontamination import find_contamination, remove_contamination
from cartlake.llm.fm_index import FMIndex, build_suffix_array
from cartlake.llm.tasks import BATCH_BYTES_SETTING, SLICE_BYTES, map_texts
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered,
    make_prose,
    make_random_texts,
)
from tests.support import settings


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def find_words(text):
    lowered = (text or "").encode().lower().decode()
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(text, items, window):
    matches = find_words(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(str(item_id))
    starts = [
        matches[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        matches[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    return len(words), len(hit_positions), sorted(matched_ids), list(zip(starts, ends))


@pytest.mark.parametrize(
    "alphabet, size", [(1, 0), (1, 63), (2, 127), (3, 500), (300, 500)]
)
def test_fm_index_search_matches_linear_scan(alphabet, size):
    rng = np.random.default_rng(size)
    text = np.append(rng.integers(alphabet, size=size), alphabet)
    assert build_suffix_array(text).tolist() == sorted(
        range(size + 1), key=lambda i: list(text[i:])
    )

    index = FMIndex(text)
    query = rng.integers(-1, alphabet, size=200)
    query[::23] = 4 * alphabet
    starts = np.arange(190)
    lengths = rng.integers(1, 6, size=190)
    for start, length, row, count in zip(
        starts, lengths, *index.search(query, starts, lengths)
    ):
        pattern = list(query[start : start + length])
        expected = [i for i in range(size) if list(text[i : i + length]) == pattern]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize(
    "window, shard_bytes", [(1, 999), (4, 50), (7, 1 << 23), (10, 1 << 20)]
)
def test_hits_item_ids_and_spans_match_reference(spark, window, shard_bytes):
    parts = ["a ", "A, ", "é\n", "b_", "a ", "b "]
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, *make_random_texts(1, parts, 200, 60)]
    benchmark_texts = [None, "", "?!", "ONE", "lorem ipsum dolor sit amet " * 3]
    items = [
        *enumerate(benchmark_texts + make_random_texts(2, parts, 15, 30)),
        (3, "two words"),
    ]
    docs = make_documents(spark, texts)
    result_df = find_contamination(
        docs, make_benchmark(spark, items), window, shard_bytes
    )
    expected = [reference_contamination(text, items, window) for text in texts]
    assert (
        collect_ordered(result_df, "n_words", "n_hit", "item_ids", "spans") == expected
    )


def test_single_ngram_matches_at_any_offset_in_benchmark_item(spark):
    items = [(item_id, make_prose(item_id, 30)) for item_id in range(21)]
    excerpts = [
        " ".join(text.split()[i : i + width]) for width in (10, 9) for i, text in items
    ]
    result_df = find_contamination(
        make_documents(spark, excerpts), make_benchmark(spark, items)
    )
    assert collect_ordered(result_df, "n_hit") == [10] * 21 + [0] * 21


def test_large_shard_combines_multiple_batches(spark):
    docs = make_documents(spark, [make_prose(seed, 50) for seed in range(40)]).coalesce(
        1
    )

    def count_texts(texts):
        return {"n_texts": np.full(len(texts), len(texts)), "seen": texts}

    with settings(spark, {BATCH_BYTES_SETTING: "1k"}):
        rows = map_texts(
            docs, count_texts, "n_texts bigint, seen string", 2 * SLICE_BYTES
        ).collect()
    assert [(row.n_texts, row.seen) for row in rows] == [
        (40, row.text) for row in docs.collect()
    ]


def test_ngrams_do_not_match_across_document_boundaries(spark):
    docs = make_documents(spark, ["red green", "blue", "re", "d green blue"]).coalesce(
        1
    )
    result_df = find_contamination(docs, make_benchmark(spark, [(1, "red green blue")]))
    assert collect_ordered(result_df, "n_hit") == [0, 0, 0, 0]


def test_searches_all_blocks_of_large_benchmark(spark):
    items = [(item_id, make_prose(item_id, 12)) for item_id in range(5000)]
    docs = make_documents(spark, [f"{items[7][1]} {items[4999][1]}"])
    result_df = find_contamination(docs, make_benchmark(spark, items))
    assert collect_ordered(result_df, "n_hit", "item_ids") == [(24, ["4999", "7"])]


def test_empty_benchmark_has_no_hits_and_null_item_id_becomes_empty_string(spark):
    docs = make_documents(spark, ["some words"])
    assert collect_ordered(
        find_contamination(docs, make_benchmark(spark, [])), "n_words", "n_hit"
    ) == [(2, 0)]
    null_id_benchmark_df = make_benchmark(spark, [(None, "some")])
    assert collect_ordered(
        find_contamination(docs, null_id_benchmark_df), "item_ids"
    ) == [[""]]


def test_removes_only_contaminated_spans(spark):
    docs = make_documents(
        spark, ["\ufeff😀 Red, green! é red green", "green red", None]
    )
    cleaned_df = remove_contamination(
        find_contamination(docs, make_benchmark(spark, [(1, "red green")]))
    )
    assert collect_ordered(cleaned_df, "text") == ["\ufeff😀 ! é ", "green red", None]
