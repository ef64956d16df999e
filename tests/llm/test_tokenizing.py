"""Test encoding, decoding and token counts against the ``tokenizers`` library run on full texts."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlake.llm import bpe, queries
from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.pieces import PieceCache
from cartlake.llm.token_counts import count_merges, count_tokens
from cartlake.llm.vocabulary import tokenizer_file
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered,
    sample_texts,
    make_random_texts,
)

BYTES, WORDS = map(tokenizer_file, (queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY))
PARTS = [
    *"  \n\t\r'sSaeé1.!",
    "\u00a0",
    "\u2028",
    "\u0301",
    "à",
    "the",
    "ll",
    "<|endoftext|>",
    "😀",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *LONG_TEXTS,
    *make_random_texts(1, PARTS, 3000, 25),
    *make_random_texts(2, "etaoinshr", 2, 20_000),
    *make_random_texts(4, [*"aeolst", "o" * 401, "e" * 700, "ll"], 20, 200),
    *make_random_texts(5, [*"-=.*", "-" * 333, "=" * 70], 20, 100),
    *make_random_texts(
        3, [chr(code_point) for code_point in range(0x3100)] + [" "] * 3000, 500, 60
    ),
]


def reference_token_ids(path, texts):
    inputs = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(
            inputs, add_special_tokens=False
        )
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_token_ids_match_reference_tokenizer(spark, path):
    encoded_df = bpe.encode(make_documents(spark, TEXTS), path)
    assert collect_ordered(encoded_df, "token_ids") == reference_token_ids(path, TEXTS)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_token_counts_match_reference_tokenizer(spark, path):
    counts_df = count_tokens(make_documents(spark, TEXTS), path)
    assert collect_ordered(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(path, TEXTS))
    )


def test_encode_decode_round_trip(spark):
    decoded_df = bpe.decode(bpe.encode(make_documents(spark, TEXTS), BYTES), BYTES)
    assert collect_ordered(decoded_df, "decoded") == [text or "" for text in TEXTS]


def test_decoding_partial_characters_matches_reference_tokenizer(spark):
    rng = random.Random(4)
    id_lists = [
        rng.choices([*range(300), 50256, 99_999], k=length % 20)
        for length in range(400)
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, token_ids array<int>"
    )
    expected = Tokenizer.from_file(BYTES).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert collect_ordered(bpe.decode(df, BYTES), "decoded") == expected


def test_decode_skips_null_and_negative_ids(spark):
    rows = [(0, None), (1, [None, 64, -5])]
    df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert collect_ordered(bpe.decode(df, BYTES), "decoded") == ["", "a"]


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2


def test_rejects_merges_ranked_before_their_inputs():
    with pytest.raises(ValueError, match="rank"):
        bpe.MergeTable(np.array([2, 0]), np.array([0, 1]), np.array([3, 2]), longest=3)


def test_rejects_tokenizer_that_does_not_split_on_whitespace(spark, tmp_path):
    config = json.loads(Path(BYTES).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(make_documents(spark, ["a"]), str(tmp_path / "unsplit.json"))


@pytest.mark.parametrize("max_bytes, n_computed", [(10_000, 3), (0, 6)])
def test_piece_cache_recomputes_only_after_eviction(max_bytes, n_computed):
    computed_pieces = []

    def compute_lengths(pieces):
        computed_pieces.extend(pieces)
        return np.array(list(map(len, pieces)), np.int32), np.arange(len(pieces) + 1)

    cache = PieceCache(compute_lengths, max_bytes)
    for _ in range(2):
        values, offsets = cache(pa.array(["a bb bb", "", "a\n ccc"]))
        assert (values.tolist(), offsets.tolist()) == ([1, 3, 3, 1, 5], [0, 3, 3, 5])
    assert len(computed_pieces) == n_computed


def test_piece_cache_is_correct_under_frequent_eviction():
    def to_code_points(pieces):
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.int32)
        return code_points, lengths_to_offsets(list(map(len, pieces)))

    cache = PieceCache(to_code_points, max_bytes=600_000)
    for seed in range(12):
        texts = make_random_texts(seed, "abcdé  ", 40, 4000)
        assert all(map(np.array_equal, cache(pa.array(texts)), to_code_points(texts)))


def test_bpe_round_trip_on_sample(spark, sample):
    texts = sample_texts(sample)
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in zip(reference_token_ids(BYTES, texts), texts)
    ]
    result = queries.bpe_round_trip(spark, sample)
    assert (
        collect_ordered(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_token_counts_on_sample(spark, sample):
    texts = sample_texts(sample)
    expected = [
        (len(text.encode()), len(ids), len(ids) > 2048)
        for ids, text in zip(reference_token_ids(WORDS, texts), texts)
    ]
    result = queries.token_counts(spark, sample)
    assert collect_ordered(result, "n_bytes", "n_tokens", "over_limit") == expected
