import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import queries
from cartlake.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered,
    make_prose,
    sample_texts,
)
from tests.llm.test_tokenizing import WORDS, reference_token_ids
from tests.support import settings

EOS_TOKEN_ID = 1
TEXTS = [*EDGE_CASE_TEXTS, *LONG_TEXTS, *(make_prose(seed, seed) for seed in range(40))]


def token_ids_with_eos(texts):
    return [[*ids, EOS_TOKEN_ID] for ids in reference_token_ids(WORDS, texts)]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("length, n_files", [(1, 1), (16, 5), (2048, None)])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, length, n_files):
    docs = make_documents(spark, TEXTS).repartition(3)
    output_dir = str(tmp_path / "token files")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_token_files(docs, output_dir, WORDS, EOS_TOKEN_ID, length, n_files)
    ids = token_ids_with_eos(TEXTS)
    expected = list(
        zip(accumulate(map(len, ids), initial=0), map(len, ids), map(as_bytes, ids))
    )
    assert (
        collect_ordered(
            read_token_files(spark, output_dir), "start", "n_tokens", "token_bytes"
        )
        == expected
    )


def test_sequences_are_fixed_length_views_and_only_last_is_padded(spark, tmp_path):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    (entry,) = write_token_files(
        docs, str(tmp_path), WORDS, EOS_TOKEN_ID, 32, 1
    ).collect()
    path = str(tmp_path / entry.file)
    assert pa.ipc.open_stream(path).schema.field("input_ids").type == pa.list_(
        pa.uint16(), 32
    )

    sequences = TokenFile(path)
    expected = sum(token_ids_with_eos(EDGE_CASE_TEXTS), [])
    padding = -len(expected) % 32
    assert len(sequences) == entry.n_sequences
    assert [i for ids, _ in sequences for i in ids] == expected + [0] * padding
    assert sequences[-1][1].to_pylist() == [True] * (32 - padding) + [False] * padding
    assert not sequences[1][0].flags.owndata and not sequences[1][0].flags.writeable


def test_writes_rows_with_null_and_duplicate_ids(spark, tmp_path):
    rows = [(2, "a", 7), (None, "b", 7), (2, "a", None), (1, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int")
    write_token_files(docs, str(tmp_path), WORDS, end_id=70_000)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in actual] == [
        (None, 0),
        (1, 2),
        (2, 3),
        (2, 5),
    ]
    assert actual[1].token_bytes == as_bytes([70_000])


def test_empty_input_round_trips(spark, tmp_path):
    assert (
        write_token_files(
            make_documents(spark, []), str(tmp_path), WORDS, EOS_TOKEN_ID
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_ignores_orphan_files_and_does_not_overwrite_committed_output(spark, tmp_path):
    (tmp_path / "00000000-lost.arrows").write_bytes(b"half")
    write_token_files(make_documents(spark, ["a"]), str(tmp_path), WORDS, EOS_TOKEN_ID)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ["b", "c"]), str(tmp_path), WORDS, EOS_TOKEN_ID
        )
    assert read_token_files(spark, str(tmp_path)).count() == 1


def test_packed_token_files_on_sample(spark, sample):
    ids = token_ids_with_eos(sample_texts(sample))
    checksums = (zlib.crc32(as_bytes(doc_token_ids)) for doc_token_ids in ids)
    expected = list(zip(accumulate(map(len, ids), initial=0), map(len, ids), checksums))
    result = queries.packed_token_files(spark, sample)
    assert collect_ordered(result, "start", "n_tokens", "ids_crc32") == expected
