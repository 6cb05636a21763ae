"""Detect personally identifiable information (PII) using weak supervision.

Regex, gazetteer and context labeling functions vote on every candidate span in the corpus.
Expectation-maximisation over the vote pattern counts estimates their accuracies and produces soft
labels. These train a span classifier that also uses a span's shape and context words as features
(Ratner et al., 2016).
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.arrays import RaggedArray, map_texts
from ebbtide.llm.label_model import LabelModel, fit_label_model
from ebbtide.llm.ordinal import OrdinalModel, fit_ordinal
from ebbtide.llm.pii_rules import (
    RECOGNIZERS,
    PII_KINDS,
    LABELING_FUNCTIONS,
    CandidateSpan,
    find_candidates,
)
from ebbtide.llm.rows import store
from ebbtide.operators.sampling import sample_rows

N_FEATURES = 1 << 20

_CANDIDATES_SCHEMA = """array<struct<
    kind: string, certain: boolean, votes: array<int>, features: array<int>>>"""
_ARROW_CANDIDATE = pa.struct(
    {
        "kind": pa.string(),
        "certain": pa.bool_(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """A label model for each PII kind, and the span classifier trained on their soft labels."""

    label_models: Mapping[str, LabelModel]
    classifier: OrdinalModel

    def find(self, docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add a ``spans`` column with the PII in each row's text, sorted by start and then kind.

        A span has a ``kind``, a code point range [``start``, ``end``) and the classifier's
        ``probability``. Valid e-mail addresses, IPv4 addresses, card numbers and international
        phone numbers are ``certain`` and always reported. Other candidates must reach
        ``min_probability`` and must not overlap a certain or more probable span.

        A null or empty text has no spans, and a very long one is scanned in full in linear time.
        Rows are processed independently, so duplicates and null ids need no special handling, and
        an empty input returns no rows. Other columns pass through, but an existing ``spans``
        column is overwritten.
        """
        classifier = self.classifier

        def detect_spans(texts: pa.Array) -> pa.Array:
            spans = [
                _choose(candidates, classifier, min_probability)
                for candidates in _find_candidates(texts)
            ]
            return pa.array(spans, pa.list_(_ARROW_SPAN))

        return docs.withColumn("spans", map_texts(detect_spans, _SPANS_SCHEMA))


def fit_pii_detector(
    docs: DataFrame,
    examples_per_pattern: int = 200,
    max_examples: int = 50_000,
    l2_penalty: float = 0.1,
) -> PiiDetector:
    """Train a detector on unlabelled documents.

    The label models are fitted on all candidates. The classifier is fitted on a deterministic
    sample of at most ``examples_per_pattern`` distinct candidates per kind and vote pattern, and
    ``max_examples`` in total. With no candidates, it falls back to the labeling functions' priors.
    """
    featurized = docs.select(
        F.inline(map_texts(_featurize_candidates, _CANDIDATES_SCHEMA))
    )
    pattern_cols = ["kind", "certain", "votes"]
    candidates = store(
        featurized.groupBy(*pattern_cols, "features").count(), "pii-candidates"
    )
    # Small enough to collect: at most one row per kind and vote pattern.
    pattern_counts = (
        candidates.groupBy(*pattern_cols).agg(F.sum("count").alias("count")).toArrow()
    )
    label_models = {
        kind: _fit_kind_label_model(pattern_counts.filter(pc.field("kind") == kind))
        for kind in PII_KINDS
    }

    # Downsample each pattern to a bounded size before the window shuffles its rows to one task.
    sample = sample_rows(candidates, examples_per_pattern, ["features"], pattern_cols)
    rank = F.row_number().over(
        Window.partitionBy(*pattern_cols).orderBy(F.xxhash64("features"))
    )
    sample = sample.withColumn("rank", rank).orderBy("rank", F.xxhash64("features"))
    examples = [
        *sample.select(*pattern_cols, "features").take(max_examples),
        *_single_vote_examples(),
    ]
    labels = np.array(
        [
            1.0 if certain else label_models[kind].posterior(np.array(votes))
            for kind, certain, votes, _ in examples
        ]
    )
    features = RaggedArray.from_lists([example[-1] for example in examples])
    classifier = fit_ordinal(
        features, np.column_stack([1 - labels, labels]), N_FEATURES, l2_penalty
    )
    return PiiDetector(label_models, classifier)


def _fit_kind_label_model(pattern_counts: pa.Table) -> LabelModel:
    votes = (
        pc.list_flatten(pattern_counts["votes"])
        .to_numpy()
        .reshape(-1, len(LABELING_FUNCTIONS))
    )
    counts = pattern_counts["count"].to_numpy()
    certain = pattern_counts["certain"].to_numpy()
    order = np.lexsort([certain, *votes.T])
    priors = np.array([lf.prior_accuracy for lf in LABELING_FUNCTIONS])
    return fit_label_model(votes[order], counts[order], certain[order], priors)


def _single_vote_examples() -> Iterator[tuple[str, bool, list[int], list[int]]]:
    """Yield a synthetic example per kind and single vote, to cover votes unseen in the corpus."""
    one_hot = np.eye(len(LABELING_FUNCTIONS), dtype=int)
    for kind in PII_KINDS:
        for votes in np.vstack([one_hot, -one_hot]).tolist():
            yield kind, False, votes, _hash_features(kind, _vote_feature_names(votes))


def _find_candidates(texts: pa.Array) -> Iterator[list[CandidateSpan]]:
    """Yield each text's candidates. A recognizer scans only the texts that match its hint."""
    hint_matches = {
        hint: pc.match_substring_regex(texts, hint).to_pylist()
        for hint in {recognizer.hint for recognizer in RECOGNIZERS}
    }
    for row, scalar in enumerate(texts):
        recognizers = [
            recognizer
            for recognizer in RECOGNIZERS
            if hint_matches[recognizer.hint][row]
        ]
        text = scalar.as_py() if recognizers else ""
        yield [
            candidate
            for recognizer in recognizers
            for candidate in find_candidates(recognizer, text)
        ]


def _featurize_candidates(texts: pa.Array) -> pa.Array:
    featurized = [
        [
            (span.finder.kind, span.certain, *_extract_votes_and_features(span))
            for span in candidates
        ]
        for candidates in _find_candidates(texts)
    ]
    return pa.array(featurized, pa.list_(_ARROW_CANDIDATE))


def _extract_votes_and_features(span: CandidateSpan) -> tuple[list[int], list[int]]:
    votes = [lf.vote(span) for lf in LABELING_FUNCTIONS]
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d]+", "a", span.value))
    feature_names = [
        *_vote_feature_names(votes),
        f"shape {shape}",
        *["certain"] * span.certain,
    ]
    feature_names += [f"before {word}" for word in span.words_before]
    feature_names += [f"after {word}" for word in span.words_after]
    return votes, _hash_features(span.finder.kind, feature_names)


def _vote_feature_names(votes: Sequence[int]) -> list[str]:
    return [
        "kind",
        *(f"vote {lf_index} {vote}" for lf_index, vote in enumerate(votes) if vote),
    ]


def _hash_features(kind: str, feature_names: Sequence[str]) -> list[int]:
    return sorted(
        {zlib.crc32(f"{kind} {name}".encode()) % N_FEATURES for name in feature_names}
    )


def _choose(
    candidates: list[CandidateSpan], classifier: OrdinalModel, min_probability: float
) -> list[tuple]:
    """Score one text's candidates and select the spans to report, resolving overlaps greedily."""
    if not candidates:
        return []
    features = RaggedArray.from_lists(
        [_extract_votes_and_features(span)[1] for span in candidates]
    )
    scored = [
        (span.finder.kind, span.start, span.end, span.certain, probability)
        for span, probability in zip(
            candidates, classifier.tails(features)[:, 0].tolist(), strict=True
        )
    ]
    selected = []
    covered = np.zeros(max(span.end for span in candidates), bool)
    for kind, start, end, certain, probability in sorted(
        scored, key=lambda s: s[3:], reverse=True
    ):
        if certain or probability >= min_probability and not covered[start:end].any():
            selected.append((kind, start, end, certain, probability))
            covered[start:end] = True
    return sorted(selected, key=lambda span: (span[1], PII_KINDS.index(span[0])))
