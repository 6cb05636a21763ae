"""Tests that word and shingle hashes map one-to-one to their source strings."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.arrays import iter_text_slices
from ebbtide.llm.words import NON_ALPHANUMERIC, hash_words, shingle_sets, variety
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.text("aAbéÉ1 \t\n\x0b\x00\x1f- 😀", max_size=60), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_correspond_one_to_one(texts):
    hashed = hash_words(
        pa.array(["ignored", *texts], pa.string())[1:], NON_ALPHANUMERIC
    )
    expected = [split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts]
    assert hashed.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashed.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({digest for _, digest in pairs})
    )


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    hashed = list(
        map(set, shingle_sets(pa.array(texts, pa.string()), 3).to_arrow().to_pylist())
    )
    raw = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words}
        for words in map(split_words, texts)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


def test_slices_keep_texts_whole_and_in_order():
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_slices(pa.array(["abc", None, "d" * 20, "e", "f"]), 8)
    ]
    assert chunks == [["abc", "", "d" * 20], ["e"], ["f"]]
    assert [len(chunk) for chunk in iter_text_slices(pa.array([], pa.string()))] == [0]


def test_variety_decreases_with_repetition():
    texts = pa.array(["a b c d e", "a a a a a", "a", ""])
    assert variety(hash_words(texts)).tolist() == [1, 0.25, 1, 1]
