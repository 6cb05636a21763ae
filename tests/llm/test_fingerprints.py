"""Test the algebraic properties of multiset hashes and compare them with Python vector sums."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ebbtide.llm.fingerprints import MultisetHash, fingerprint_documents
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus


def test_fingerprints_match_iff_paragraph_multisets_match(spark, capsys):
    texts = [
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb",
        "a\nb\nb",
        "b\na\nb",
        "a b\nc",
        "A\nb\nc",
        "a\na\nb",
    ]
    rows = corpus.make_document_rows(texts) + corpus.make_edge_case_rows()
    result = fingerprint_documents(corpus.documents(spark, rows))
    actual = corpus.collect_sorted_rows(result, "text", "fingerprint")
    pairs = {
        (tuple(sorted(filter(None, (text or "").split("\n")))), digest)
        for text, digest in actual
    }
    assert (
        len(pairs)
        == len({paragraphs for paragraphs, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert len(actual) == len(rows) and ((), "0" * 1024) in pairs
    corpus.assert_columns_preserved(result)
    corpus.assert_native_plan(result, capsys)


@pytest.mark.parametrize(
    "hashing", [MultisetHash(), MultisetHash(lanes=16, lane_bits=12)]
)
def test_incremental_update_matches_recomputed_fingerprint(spark, hashing):
    repeated = "again\n" * 300
    rows = [
        (
            f"kept\nold\n{repeated}",
            "old",
            f"new\n{repeated}",
            f"{repeated}new\nkept\n{repeated}",
        )
    ]
    edits_df = create_small_dataframe(
        spark, rows, "before string, removed string, added string, after string"
    )
    updated = hashing.insert(hashing.delete(hashing.of("before"), "removed"), "added")
    fingerprints = (updated, hashing.of("after"), hashing.of("before"))
    incremental, recomputed, original = edits_df.select(
        *map(hashing.to_hex, fingerprints)
    ).first()
    assert (
        incremental == recomputed != original
        and len(recomputed) == hashing.lanes * hashing.lane_bits // 4
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    paragraphs = corpus.words(random.Random(1), 200)
    shifts = [0, 5, 20, 50, 100]
    rows = corpus.make_document_rows(
        ["\n".join(paragraphs[shift : shift + 100]) for shift in shifts] + [None]
    )
    reference_text = F.lit("\n".join(paragraphs[:100]))
    result = fingerprint_documents(
        corpus.documents(spark, rows), first=reference_text, own="text"
    )
    near_first, near_own = zip(
        *result.orderBy("doc_id").select("near_first", "near_own").collect()
    )
    expected = [(100 - shift) / (100 + shift) for shift in shifts]
    assert near_first == pytest.approx([*expected, 0], abs=0.13) and set(near_own) == {
        1
    }
    assert fingerprint_documents(corpus.documents(spark, [])).collect() == []


def test_fingerprints_and_similarity_match_reference(spark):
    def compute_hash_vector(text):
        digests = [
            hashlib.sha256(paragraph.encode()).digest()
            for paragraph in text.split("\n")
            if paragraph
        ]
        seeds = [xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(128)]
        hashes = np.array(
            [[xxh64_intdigest(d, seed) for seed in seeds] for d in digests], "u8"
        )
        return (2 * (hashes.view("i8") >> 56) + 1).sum(axis=0)

    texts = "one\ntwo\ntwo\n\ntrês 😀", "two\none\nfour"
    docs_df = corpus.documents(spark, [(1, *texts)])
    row, (a, b) = fingerprint_documents(docs_df, other="source").first(), map(
        compute_hash_vector, texts
    )
    expected_hex = [vector.astype(">i4").tobytes().hex() for vector in (a, b)]
    assert [row.fingerprint, row.other_fingerprint] == expected_hex
    assert row.near_other == pytest.approx(a @ b / (a @ a + b @ b - a @ b))
    assert fingerprint_documents(docs_df.limit(0)).collect() == []
