"""Tests for sequence packing: exact round trips, and the heuristic against a naive reference."""

import os
import random
import zlib
from collections import Counter
from dataclasses import astuple
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbtide.llm import queries
from ebbtide.llm.chat import rotate_perspectives
from ebbtide.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_dialogues,
    pack_examples,
)
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def grouped(pieces, group_key, sort_key):
    pieces = sorted(pieces, key=lambda piece: (repr(piece[group_key]), piece[sort_key]))
    return [list(group) for _, group in groupby(pieces, lambda piece: piece[group_key])]


def decode_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def pack_and_validate(pieces, limits):
    sequences = grouped(pieces, "sequence_id", "offset")
    for sequence in sequences:
        *offsets, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and min(
            p.length for p in sequence
        ) > 0
        usage = (n_tokens, len(sequence), sum(piece.n_loss for piece in sequence))
        assert all(np.less_equal(usage, astuple(limits)))
    return sequences


def make_pieces(sizes):
    return [
        Piece(n, size, 0, np.zeros(size), n_loss)
        for n, (size, n_loss) in enumerate(sizes)
    ]


def test_greedy_packing_selects_fitting_piece_with_largest_dot_product():
    rng = random.Random(1)
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=96)
    lengths = [rng.randint(1, 160) for _ in range(300)]
    pool = make_pieces(
        [(length, rng.randint(0, min(length, 70))) for length in lengths]
    )
    capacity = np.array(astuple(limits))
    demands = {piece.doc_id: np.array(piece.demands) / capacity for piece in pool}
    weights = np.mean(list(demands.values()), axis=0)
    expected = []
    while demands:
        remaining, selected = np.ones(3), []
        while candidates := [
            n for n, demand in demands.items() if all(demand <= remaining + 1e-9)
        ]:
            scores = [
                round(sum(weights * demands[n] * remaining), 12) for n in candidates
            ]
            selected.append(candidates[np.argmax(scores)])
            remaining = remaining - demands.pop(selected[-1])
        expected.append(selected)
    actual = fill_sequences(pool, limits, max_padding=None)
    assert [[piece.doc_id for piece in sequence] for sequence in actual] == expected


def test_long_prompts_are_paired_with_long_answers():
    pool = make_pieces([(50, 45)] * 20 + [(50, 5)] * 20)
    sequences = fill_sequences(
        pool, SequenceLimits(tokens=100, segments=4, loss_tokens=50), None
    )
    assert [[piece.n_loss for piece in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 20


def test_splits_pieces_to_fill_remaining_capacity():
    pool = make_pieces([(600, 600)] * 128)
    limits = SequenceLimits(1024, 64, 1024)
    assert [
        len(list(fill_sequences(pool, limits, max_padding)))
        for max_padding in (None, 0)
    ] == [128, 75]
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(1024, 0, 1024)


def test_packs_all_edge_case_rows_without_shuffle(
    spark, tokenizer_file, encode, capsys
):
    rows = corpus.make_edge_case_rows()
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=100)
    docs = corpus.documents(spark, rows).withColumns(
        {"part": F.lit(1), "prompt": F.lit("x")}
    )
    result = pack_examples(docs, tokenizer_file, 7, limits, pool_size=50)
    pieces = result.collect()
    pack_and_validate(pieces, limits)
    actual = [
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(decode_token_ids([piece]), piece.start)
    ]
    examples = [(doc_id, [*encode(text), 7]) for doc_id, text, _ in rows]
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in examples
        for token in enumerate(ids)
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)
    result.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (
        pack_examples(corpus.documents(spark, []), tokenizer_file, 7, limits).collect()
        == []
    )


def test_instructions_are_not_split_and_loss_mask_covers_only_answers(
    spark, tokenizer_file, encode
):
    # The questions and answers are synthetic.
    rng = random.Random(2)
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=120)
    rows = [
        (n, *(corpus.random_text(rng, rng.randint(0, 20)) for _ in "qa"))
        for n in range(200)
    ]
    rows.append((200, "No question.", None))
    docs = corpus.documents(spark, rows)
    result = pack_examples(
        docs, tokenizer_file, 0, limits, prompt="source", max_padding=None
    )
    assembled = {
        row.sequence_id: row for row in assemble_sequences(result, 256, 9).collect()
    }
    sequences = pack_and_validate(result.collect(), limits)
    assert sum(map(len, sequences)) == len(rows) and len(sequences) == len(assembled)
    for sequence in sequences:
        ids, mask = [], []
        for _, answer, question in (rows[piece.doc_id] for piece in sequence):
            ids += [*encode(question), *encode(answer), 0]
            mask += [False] * len(encode(question)) + [True] * (len(encode(answer)) + 1)
        row, padding = assembled[sequence[0].sequence_id], 256 - len(ids)
        assert (decode_token_ids([row]), row.loss_mask) == (
            ids + [9] * padding,
            mask + [False] * padding,
        )
        assert row.segment_lengths == [piece.length for piece in sequence]


def test_query_packs_every_token_once_with_under_1_percent_padding(spark, data, encode):
    pieces = queries.packed_sequences(spark, data).collect()
    documents = pq.read_table(f"{data}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"] for row in documents}
    for doc_pieces in grouped(pieces, "doc_id", "start"):
        ids = np.array([*encode(texts.pop(doc_pieces[0].doc_id)), 0], "<u4")
        assert [*(p.start for p in doc_pieces), len(ids)] == [
            0,
            *accumulate(p.length for p in doc_pieces),
        ]
        for piece in doc_pieces:
            checksum = zlib.crc32(ids[piece.start :][: piece.length])
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))
    sequences = pack_and_validate(pieces, queries.SEQUENCE_LIMITS)
    assert not texts and sum(piece.length for piece in pieces) > 0.99 * 1024 * len(
        sequences
    )
    assert sorted(pieces) == sorted(queries.packed_sequences(spark, data).collect())


def count_expected_tokens(rows, encode):
    """Count the expected occurrences of each (doc_id, position, token ID, loss flag) tuple."""
    counts = Counter()
    for doc_id, text, spans in rows:
        loss_ranges = [
            range(*span) for span in spans or () if span and None not in span
        ]
        flagged_chars = [
            (any(pos in r for r in loss_ranges), char)
            for pos, char in enumerate(text or "")
        ]
        runs = groupby(flagged_chars, lambda pair: pair[0])
        tokens = [
            (token_id, has_loss)
            for has_loss, run in runs
            for token_id in encode("".join(c for _, c in run))
        ]
        counts.update((doc_id, pos, *token) for pos, token in enumerate(tokens))
    return counts


def count_packed_tokens(sequences, limits, pad_id):
    counts = Counter()
    for row in sequences:
        pieces = zip(row.doc_ids, row.starts, row.segment_lengths, strict=True)
        positions = [
            (doc_id, start + n)
            for doc_id, start, length in pieces
            for n in range(length)
        ]
        tokens = list(zip(decode_token_ids([row]), row.loss_mask, strict=True))
        assert len(tokens) == limits.tokens and set(tokens[len(positions) :]) <= {
            (pad_id, False)
        }
        assert (
            len(row.starts) <= limits.segments
            and sum(row.loss_mask) <= limits.loss_tokens
        )
        assert min(row.segment_lengths) > 0
        counts.update(
            (*pos, *token) for pos, token in zip(positions, tokens, strict=False)
        )
    return counts


@pytest.mark.parametrize("max_padding", [None, 0])
def test_edge_case_dialogues_preserve_tokens_and_loss_mask(
    spark, tokenizer_file, encode, max_padding
):
    rng = random.Random(3)
    limits = SequenceLimits(64, 3, 20)
    rows = []
    texts = [corpus.random_text(rng, rng.randint(1, 30)) for _ in range(60)]
    for doc_id, text, _ in corpus.make_document_rows(
        [*texts, None, "", "é😀 \0", "long " * 5000]
    ):
        starts = [
            rng.randint(-5, len(text or "") + 5) for _ in range(rng.randint(0, 4))
        ]
        rows.append(
            (doc_id, text, [(start, start + rng.randint(-2, 40)) for start in starts])
        )
    rows += [
        rows[0],
        (None, "no spans", None),
        (1, "odd spans", [None, (None, 3), (5, None)]),
    ]
    schema = "doc_id long, text string, loss_spans array<struct<start: int, stop: int>>"
    dialogues = (
        create_small_dataframe(spark, rows, schema)
        .withColumn("ids", F.lit(0))
        .repartition(2)
    )
    packed_df = pack_dialogues(
        dialogues, tokenizer_file, 1, limits, max_padding, pool_size=50
    )
    assert count_packed_tokens(packed_df.collect(), limits, 1) == count_expected_tokens(
        rows, encode
    )
    assert pack_dialogues(dialogues.limit(0), tokenizer_file, 1, limits).collect() == []


def test_rendered_conversations_within_limits_are_not_split(
    spark, tiny_data, tokenizer_file, encode
):
    rendered_df = rotate_perspectives(
        spark.read.parquet(f"{tiny_data}/conversations.parquet")
    )
    doc_id = F.xxhash64("conv_id", "perspective").alias("doc_id")
    dialogues = rendered_df.select(doc_id, "text", "loss_spans")
    limits = SequenceLimits(4096, 16, 2048)
    sequences = pack_dialogues(dialogues, tokenizer_file, 1, limits).collect()
    expected = count_expected_tokens(dialogues.collect(), encode)
    assert count_packed_tokens(sequences, limits, 1) == expected
    lengths = Counter(t[0] for t in expected)
    loss_counts = Counter(t[0] for t in expected if t[-1])
    piece_counts = Counter(doc_id for row in sequences for doc_id in row.doc_ids)
    ids_within_limits = [
        n
        for n in lengths
        if lengths[n] <= limits.tokens and loss_counts[n] <= limits.loss_tokens
    ]
    assert {piece_counts[n] for n in ids_within_limits} == {1} and len(sequences) < len(
        lengths
    )
