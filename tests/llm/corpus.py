"""Helpers for building test texts and small document DataFrames. All data is synthetic."""

import random
import re
import string

import pyarrow as pa

SYLLABLES = [
    a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "u", "é", "or", "an")
]

# These share names with the operators' intermediate columns and must pass through unchanged.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "copies",
    "removed",
    "words",
    "first",
    "position",
    "content",
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random words replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[pos : pos + n_removed] = words(rng, n_added)
    return " ".join(tokens)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, empty and very long texts, and duplicates."""
    rng = random.Random(99)
    duplicate_text = random_text(rng, 30)
    long_text = random_text(rng, 150_000)
    texts = [
        None,
        "",
        " \t\n\r ",
        "one",
        "ONE",
        "É é 😀 \x00 é",
        "\n\n--\n",
        long_text,
        duplicate_text,
    ]
    rows = [
        (first_id + n, text, None if n % 3 else "odd") for n, text in enumerate(texts)
    ]
    duplicate_id_row = (first_id + 3, random_text(rng, 20), "odd")
    return [
        *rows,
        rows[-1],
        duplicate_id_row,
        (None, random_text(rng, 25), None),
        (None, None, None),
    ]


def documents(spark, rows: list[tuple]):
    """Create a three-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    doc_ids, texts, sources = zip(*rows, strict=True) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_document_rows(texts: list[str], source: str = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(df.select(*(columns or df.columns)).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_columns_preserved(df) -> None:
    assert collect_sorted_rows(df.select(*CONFLICTING_COLUMNS).distinct()) == [
        CONFLICTING_COLUMNS
    ]


def assert_native_plan(df, capsys) -> None:
    df.explain()
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def components(nodes, edges) -> dict:
    """Map each node to its connected component by merging sets along the edges."""
    by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if by_node[a] is not by_node[b]:
            by_node[a] |= by_node[b]
            by_node.update(dict.fromkeys(by_node[b], by_node[a]))
    return by_node
