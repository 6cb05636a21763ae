"""Tests for pairing each document with the next one, against a sort-based reference."""

import pytest

from ebbtide.llm.neighbours import with_next_text
from tests.llm import corpus

SPARSE_ID_ROWS = [
    (n, f"text {n}", None) for n in (-300, 0, 1, 255, 256, 256, 257, 9000, 2**62)
]


@pytest.mark.parametrize(
    "rows", [[], SPARSE_ID_ROWS[:1], SPARSE_ID_ROWS + corpus.make_edge_case_rows()]
)
def test_pairs_each_text_with_next_in_descending_id_order(spark, rows):
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    ordered = sorted(
        (row for row in texts if row[0] is not None), key=lambda row: (-row[0], row[1])
    )
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(ordered, ordered[1:] + ordered[:1], strict=True)
    ]
    expected += [(*row, "") for row in texts if row[0] is None]
    actual = corpus.collect_sorted_rows(with_next_text(corpus.documents(spark, rows)))
    assert actual == corpus.sort_rows(expected)
