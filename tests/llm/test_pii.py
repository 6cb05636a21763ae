"""Tests for PII detection: high-confidence spans against regexes, learnt spans against examples.

All names, addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from ebbtide.llm import queries
from ebbtide.llm.label_model import fit_label_model
from ebbtide.llm.pii import fit_pii_detector
from tests.llm import corpus

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

PII_EXAMPLES = [
    ("phone", "please call ", "(415) 555-0132"),
    ("email", "write to ", "jo.doe [at] example [dot] org"),
    ("ip", "login from ", "2001:db8:85a3::8a2e:370:7334"),
    ("iban", "my account ", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "their ssn is ", "078-05-1120"),
    ("secret", "token = ", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
    ("name", "dear ", "Maria Exemplo"),
    ("name", "as Dr. ", "Mustermann"),
    ("address", "ship it to ", "12 Invented Hill Road"),
    ("address", "at ", "12 Main St"),
    ("phone", "Call me on ", "4155550132"),
    ("birthdate", "born on ", "1984-02-29"),
]
NON_PII_EXAMPLES = [
    "the meeting of 2019-03-04 went well",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 fixed it",
    "order 1234 567 8901 is late",
    "the parcel 9807915762804491 arrived",
    "the parcel 4807915762804493 arrived",
    "version 300.1.22.4 is out",
    "the Maria Exemplo Hospital is new",
    "see the 100 Best Films list",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit << (pos % 2), 10))
        for pos, digit in enumerate(reversed(digits))
    )
    return {
        "email": True,
        "ip": kind == "ip" and all(float(octet) <= 255 for octet in value.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def find_high_confidence_spans(text):
    matches = [
        (k, m)
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_equal_validated_regex_matches(spark):
    rng = random.Random(1)
    fragments = [
        *"0149 ..--@+()_é😀x",
        "256",
        "255.",
        "a@b.c",
        "4111 1111 1111 1111",
        "+49 30 901820",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.02.3.4",
        "1." + "9" * 5000 + ".1.1",
    ]
    rows = corpus.make_document_rows(texts) + corpus.make_edge_case_rows()
    docs = corpus.documents(spark, rows)
    result = fit_pii_detector(docs).find(docs)
    actual = [
        (r.doc_id, [span[:3] for span in r.spans if span.certain])
        for r in result.collect()
    ]
    expected = [(doc_id, find_high_confidence_spans(text)) for doc_id, text, _ in rows]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)
    assert {span[0] for _, spans in expected for span in spans} == PATTERNS.keys()
    corpus.assert_columns_preserved(result)


def test_long_non_matching_inputs_are_scanned_in_linear_time(spark):
    texts = [
        "a" * 500_000 + " @ 1",
        "7" * 500_000,
        "1 " * 250_000,
        "+1" + "-" * 500_000,
    ]
    docs = corpus.documents(spark, corpus.make_document_rows(texts))
    assert fit_pii_detector(docs).find(docs).filter("size(spans) > 0").isEmpty()


def test_classifier_detects_pii_and_ignores_hard_negatives(spark):
    rng = random.Random(2)
    phrases = [prefix + value for _, prefix, value in PII_EXAMPLES] + NON_PII_EXAMPLES

    def make_docs(repeats):
        texts = [
            f"{corpus.random_text(rng, 5)} {phrase} {corpus.random_text(rng, 5)}"
            for phrase in phrases * repeats
        ]
        return corpus.documents(spark, corpus.make_document_rows(texts))

    expected = [[(kind, value)] for kind, _, value in PII_EXAMPLES] + [[]] * len(
        NON_PII_EXAMPLES
    )
    for train_df in (make_docs(20), make_docs(0)):
        actual = (
            fit_pii_detector(train_df).find(make_docs(1)).orderBy("doc_id").collect()
        )
        assert [
            [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in actual
        ] == expected


def test_context_cues_detect_names_missing_from_gazetteer(spark):
    # The people and places are synthetic test data.
    cases = {
        "Dear Kevin Miller,": ["Kevin Miller"],
        "my name is Wei Zhang": ["Wei Zhang"],
        "Kind Regards,\nÉlodie O'Exemple": ["Élodie O'Exemple"],
        "signed by Kofi T. McSample-Test": ["Kofi T. McSample-Test"],
        "dear Ravi Probe and Mei Ling Muster": ["Ravi Probe", "Mei Ling Muster"],
        "we met Maria Exemplo": ["Maria Exemplo"],
        "contact Invented Valley Hospital": [],
        "contact the Maria Exemplo Hospital": [],
        "across the Invented Valley": [],
        "Kevin Miller was admitted": ["Kevin Miller"],
        "contact Customer Service": [],
        "Dear Sir Or Madam,": [],
        "signed in New York": [],
    }
    rng = random.Random(4)

    def make_docs(phrases):
        texts = [
            f"{corpus.random_text(rng, 5)} {phrase} {corpus.random_text(rng, 5)}"
            for phrase in phrases
        ]
        return corpus.documents(spark, corpus.make_document_rows(texts))

    headings = [corpus.random_text(rng, 2).title() for _ in range(2000)]
    for train_phrases in ([*cases] * 20, [*cases, *headings], []):
        actual = (
            fit_pii_detector(make_docs(train_phrases))
            .find(make_docs(cases))
            .orderBy("doc_id")
            .collect()
        )
        assert [[r.text[s.start : s.end] for s in r.spans] for r in actual] == [
            *cases.values()
        ]


def make_pii_sample(rng):
    """Return a text containing a random value, with labels {(kind, value)} or an empty set if not PII."""

    def digits(count):
        return "".join(rng.choices("123456789", k=count))

    def hex_digits(count):
        return f"{rng.getrandbits(4 * count):0{count}x}"

    name = corpus.random_text(rng, 2).title()
    account = digits(18)
    date = f"19{digits(2)}-0{digits(1)}-1{digits(1)}"
    iban_checksum = 98 - int(f"{account}131400") % 97
    kind, value, templates = rng.choice(
        [
            (
                "email",
                f"{digits(3)}jo [at] example [dot] org",
                ["write to {}", "see {}"],
            ),
            (
                "ip",
                ":".join(hex_digits(4) for _ in range(8)),
                ["login from {}", "at {}"],
            ),
            ("phone", f"({digits(3)}) {digits(3)}-{digits(4)}", ["call {}", "try {}"]),
            ("phone", digits(10), ["call me on {}", "mobile: {}"]),
            ("iban", f"DE{iban_checksum:02}{account}", ["account {}", "pay {}"]),
            ("ssn", f"0{digits(2)}-{digits(2)}-{digits(4)}", ["ssn {}", "number {}"]),
            ("secret", hex_digits(32), ["token = {}", "password: {}"]),
            ("name", name, ["dear {},", "signed by {}", "then {} said", "see Dr. {}"]),
            ("address", f"{digits(2)} {name} Road", ["ship to {}", "at {}"]),
            ("address", f"{digits(3)} {name} Ave", ["lives at {}", "near {}"]),
            ("birthdate", date, ["born on {}", "dob: {}"]),
            (None, date, ["the meeting of {}", "release {}"]),
            (None, digits(10), ["order {}", "about {}"]),
            (None, hex_digits(40), ["commit {}", "checksum {}"]),
            (None, name, ["chapter: {}", "the {} Museum"]),
            (None, name, ["contact {} Support", "signed in {} County"]),
        ]
    )
    phrase = rng.choice(templates).format(value)
    text = f"{corpus.random_text(rng, 5)} {phrase} {corpus.random_text(rng, 5)}"
    return text, {(kind, value)} if kind else set()


def test_each_learnt_kind_has_90_percent_precision_and_recall_on_held_out_data(spark):
    rng = random.Random(5)
    train_labels, test_labels = (
        dict(make_pii_sample(rng) for _ in range(1400)) for _ in range(2)
    )
    train_df, test_df = (
        corpus.documents(spark, corpus.make_document_rows([*t]))
        for t in (train_labels, test_labels)
    )
    true_positives = Counter()
    predicted = Counter()
    support = Counter()
    for row in fit_pii_detector(train_df).find(test_df).collect():
        detected = {(span.kind, row.text[span.start : span.end]) for span in row.spans}
        labels = test_labels[row.text]
        for counter, spans in (
            (true_positives, detected & labels),
            (predicted, detected),
            (support, labels),
        ):
            counter.update(kind for kind, _ in spans)
    assert len(support) == 9 and predicted.keys() == support.keys()
    assert not [
        kind
        for kind in support
        if true_positives[kind] < 0.9 * max(predicted[kind], support[kind])
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.97, 0.9, 0.75, 0.55, 0.55])
    labels = np.where(rng.random(20_000) < 0.3, 1, -1)[:, None]
    is_correct, has_vote = rng.random((2, len(labels), 5)) < [[accuracies], [[0.8] * 5]]
    votes = np.where(is_correct, labels, -labels) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.zeros(len(counts), bool), np.full(5, 0.75)
    )
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.07)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(1) > 0
    assert (
        np.mean(model_preds == (labels[:, 0] > 0))
        > np.mean(majority_preds == (labels[:, 0] > 0)) + 0.04
    )


def test_query_hashes_high_confidence_spans_and_adds_only_secrets(spark, data):
    documents = pq.read_table(f"{data}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"] for row in documents}
    result = queries.personal_data(spark, data).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = find_high_confidence_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        secret_matches = re.finditer(r'token = "(\w{20,})"', texts[row.doc_id])
        expected = {
            *span_strings,
            *("secret:{}:{}".format(*match.span(1)) for match in secret_matches),
        }
        assert set(filter(None, row.spans.split(","))) == expected


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark, [])
    assert fit_pii_detector(docs).find(docs).collect() == []
