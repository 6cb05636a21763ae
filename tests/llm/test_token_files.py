"""Round-trip tests for the Simple-8b codec, and token file tests against the reference tokenizer."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ebbtide.llm import queries, simple8b, tokenizing
from ebbtide.llm.token_files import read_token_files, write_token_files
from tests.llm import corpus

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)
TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZéíà×€1.,!😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def encode_reference_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=60)
@given(
    RUNS_STRATEGY,
    st.sampled_from([None, 1, 255, 2**32 - 1]),
    st.integers(0, 3000),
    st.integers(0, 3000),
)
def test_codec_round_trips_full_arrays_and_slices(runs, escape, start, length):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, size) for bits, size in runs)]
    )
    packed = simple8b.encode(ids, escape)
    assert packed.decode().tolist() == ids.tolist()
    assert (
        packed.decode(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_words_are_packed_greedily_in_standard_simple8b_layout():
    packed = simple8b.encode(
        np.array([0] * 360 + [1] * 60 + [5000, 1, 2, 3, 7]), 2**20 - 1
    )
    assert packed.words.tolist() == [
        0 << 60,
        1 << 60,
        2 << 60 | 2**60 - 1,
        12 << 60 | 3 << 45 | 2 << 30 | 1 << 15 | 5000,
        15 << 60 | 7,
    ]


def test_escaping_rare_large_ids_reduces_encoded_size():
    ids = np.where(np.arange(8000) % 20, np.arange(8000) % 200, 2**32 - 1)
    packed = simple8b.encode(ids)
    assert packed.escaped.tolist() == [2**32 - 1] * 400
    assert packed.n_bytes < simple8b.encode(ids, 2**32 - 1).n_bytes


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(
    tokenizer_file, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 20_000)
    tokenizer_json = tokenizer_file.with_name(name).read_text()
    encoder = tokenizing.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(database=None, deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=8,
        )
    )
    def check(texts):
        actual = encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
        assert actual == [encode_reference_ids(tokenizer, text) for text in texts]

    check()
    check.hypothesis.inner_test(["\r\n\n<|endoftext|>é \t!", "a\n\n<|endoftext|>"])


def test_edge_case_rows_round_trip_in_order_without_gaps(
    spark, tokenizer_file, tmp_path
):
    rows = [(-5, "first", None), *corpus.make_edge_case_rows()]
    path = (tmp_path / "ids").as_uri()
    write_token_files(
        corpus.documents(spark, rows), path, tokenizer_file, end_id=70_000
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = [
        (doc_id, [*encode_reference_ids(tokenizer, text), 70_000])
        for doc_id, text, _ in rows
    ]
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert corpus.sort_rows(decoded) == corpus.sort_rows(expected)
    non_null_doc_ids = sorted(doc_id for doc_id, *_ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in decoded[:-1]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(corpus.documents(spark, []), path, tokenizer_file, end_id=2)


def test_packed_token_ids_returns_offset_length_and_checksum(
    spark, data, tokenizer_file
):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = []
    offset = 0
    for row in pq.read_table(f"{data}/documents.parquet").sort_by("doc_id").to_pylist():
        ids = np.array([*encode_reference_ids(tokenizer, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.packed_token_ids(spark, data).collect()) == expected
