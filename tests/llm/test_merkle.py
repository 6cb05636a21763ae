"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import merkle
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof as (left siblings, right siblings) per level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions, strict=True):
            siblings = sibling_groups[pos // fanout]
            child_index = pos % fanout
            proof.append(
                ("".join(siblings[:child_index]), "".join(siblings[child_index + 1 :]))
            )
        nodes, positions = list(map(digest, sibling_groups)), [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows, fanout=2):
    """Return each row with its leaf hash, language subroot, root and proof."""
    languages = sorted(
        {row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(row))
    )
    groups = [
        [row for row in sorted_rows if row[2] == language] for language in languages
    ]
    subtrees = [tree(list(map(compute_leaf_hash, group)), fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, compute_leaf_hash(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def table(spark, rows):
    conflicting_cols = dict.fromkeys(
        [*corpus.CONFLICTING_COLUMNS, "tree", "node", "top", "leaf", "proven"]
    )
    return create_small_dataframe(spark, rows, SCHEMA).withColumns(
        {name: F.lit(name) for name in conflicting_cols}
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    doc_counts = {"en": 257, "de": 64, "é": 2, "z": 1, "": 9, "😀": 3, "￮": 17}
    languages = [
        language for language, count in doc_counts.items() for _ in range(count)
    ]
    doc_ids = rng.sample(range(-500, 5000), len(languages))
    id_language_pairs = zip(doc_ids, languages, strict=True)
    regular_rows = [
        (n, "web", language, n % 7, corpus.random_text(rng, 3))
        for n, language in id_language_pairs
    ]
    return regular_rows + [
        (n, source, None, None, text)
        for n, text, source in corpus.make_edge_case_rows()
    ]


@pytest.mark.parametrize(("fanout", "block"), [(2, 256), (2, 8), (3, 9)])
def test_leaves_roots_and_proofs_match_reference(
    spark, monkeypatch, rows, fanout, block
):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    manifest = merkle.verify_proofs(
        merkle.build_manifest(table(spark, rows), fanout=fanout)
    )
    actual = [
        (*row[:4], list(map(tuple, row.proof)), *row[5:])
        for row in manifest.withColumn("digest", merkle.proof_digest()).collect()
    ]
    expected = [
        (row[0], leaf, subroot, root, proof, root, True, digest(map("".join, proof)))
        for row, leaf, subroot, root, proof in build_reference_manifest(rows, fanout)
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


def test_audit_detects_changed_rows_added_rows_and_forged_manifest(spark, rows):
    rows = rows[-20:]
    manifest = merkle.build_manifest(table(spark, rows))
    root = build_reference_manifest(rows)[0][3]
    # The changes are synthetic. One only shifts a character across a field boundary.
    tampered_rows = [
        (rows[0][0], "we", f"b{rows[0][2]}", *rows[0][3:]),
        (None, None, None, None, ""),
    ]
    received_df = table(spark, rows[1:] + tampered_rows)
    result = merkle.audit_documents(received_df, manifest, root)
    assert corpus.collect_sorted_rows(
        result.filter("NOT verified"), *merkle.FIELDS
    ) == corpus.sort_rows(tampered_rows)
    assert result.filter("verified").count() == len(rows) - 1
    corpus.assert_columns_preserved(result)
    forged_manifest = merkle.build_manifest(received_df).withColumn("root", F.lit(root))
    assert (
        merkle.audit_documents(received_df, forged_manifest, root)
        .filter("verified")
        .isEmpty()
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark, capsys):
    row = (1, None, "en", 0, "")
    manifest = merkle.build_manifest(table(spark, [row]), other=F.lit("0" * 64))
    assert manifest.collect() == [(1, "0" * 64, *[compute_leaf_hash(row)] * 3, [])]
    assert [
        merkle.verify_proofs(manifest, leaf_col).first().verified
        for leaf_col in ("leaf", "other")
    ] == [1, 0]
    corpus.assert_native_plan(manifest, capsys)
    assert merkle.verify_proofs(merkle.build_manifest(table(spark, []))).collect() == []
    with pytest.raises(ValueError, match="two children"):
        merkle.build_manifest(table(spark, []), fanout=1)


def test_diff_reports_missing_duplicated_and_changed_rows(spark):
    def make_docs(rows):
        schema = "doc_id long, source string, lang string, n_chars long, text string, leaf string"
        return spark.createDataFrame(
            [(n, "web", None, 1, text, "own") for n, text in rows], schema
        )

    common_rows = [(1, "a"), (2, "long " * 100_000), (3, "twice"), (None, None)]
    original_df = make_docs(
        [*common_rows, (3, "twice"), (4, "lost"), (5, None), (None, "x")]
    )
    modified_df = make_docs([*common_rows, (1, "a"), (5, ""), (6, "new"), (None, "y")])
    manifest = merkle.build_manifest(original_df)
    assert set(merkle.diff_against_manifest(modified_df, manifest).collect()) == {
        (1, 0, 1, "added"),
        (3, 1, 0, "removed"),
        (4, 1, 0, "removed"),
        (5, 1, 1, "changed"),
        (6, 0, 1, "added"),
        (None, 1, 1, "changed"),
    }
    assert merkle.diff_against_manifest(original_df, manifest).isEmpty()
    assert (
        sum(
            row.n_missing
            for row in merkle.diff_against_manifest(make_docs([]), manifest).collect()
        )
        == 8
    )
    assert (
        sum(
            row.n_extra
            for row in merkle.diff_against_manifest(
                modified_df, manifest.limit(0)
            ).collect()
        )
        == 8
    )
