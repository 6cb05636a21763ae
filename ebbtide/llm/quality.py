"""Document quality scoring and filtering using ordinal regression on hashed text features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.arrays import (
    RaggedArray,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
    to_utf8_bytes,
)
from ebbtide.llm.ordinal import OrdinalModel, fit_ordinal
from ebbtide.llm.rows import pack_rows, unpack_rows
from ebbtide.llm.words import NON_ALPHANUMERIC, hash_words, variety

TOXIC, JUNK, CLEAN = GRADES = range(3)

# Character classes whose ratios separate prose from junk: uppercase, digits, punctuation, symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

# Each ratio is encoded as one binary feature per threshold that it exceeds.
_RATIO_THRESHOLDS = np.array(
    [0.01, 0.02, 0.03, 0.045, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8]
)

STEM_BYTES = 5
WORD_FEATURES = 1 << 22
N_FEATURES = WORD_FEATURES + (len(_CHARACTER_CLASSES) + 2) * len(_RATIO_THRESHOLDS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model that scores full texts without requiring a shuffle."""

    regression: OrdinalModel

    def grade(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` and ``selected`` to every row.

        The tail probability is P(grade >= ``min_grade``), where ``min_grade`` defaults to the
        highest grade. A row is selected if that probability is at least ``min_probability``. Texts
        that are null or have no words get grade 0 with probability 1, and long texts are not
        truncated. Duplicate rows get identical grades, and empty input returns no rows. The new
        columns overwrite existing columns of the same name.
        """
        return unpack_rows(
            pack_rows(docs, graded=self._graded(min_grade)),
            expected_grade=F.col("graded.expected"),
            tail_probability=F.col("graded.tail"),
            selected=F.col("graded.tail") >= min_probability,
        )

    def select(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Filter to the rows that ``grade`` marks as selected, without adding columns."""
        return docs.filter(self._graded(min_grade)["tail"] >= min_probability)

    def _graded(self, min_grade: int | None) -> Column:
        regression = self.regression
        max_grade = len(self.regression.thresholds)
        min_grade = max_grade if min_grade is None else min_grade
        if not 1 <= min_grade <= max_grade:
            raise ValueError(
                f"min_grade must lie between 1 and {max_grade}, got {min_grade}"
            )

        def predict(texts: pa.Array) -> pa.Array:
            features = extract_hashed_features(texts)
            tail_probs = regression.tails(features) * (features.lengths > 0)[:, None]
            return to_struct_array(
                expected=tail_probs.sum(1), tail=tail_probs[:, min_grade - 1].copy()
            )

        return map_texts(predict, "expected double, tail double")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the binary ``quality`` and ``toxic`` labels to a ``grade``, or null if undetermined.

    From worst to best, the grades are: toxic, junk (not known to be toxic), and clean.
    """
    grade_sql = f"""CASE WHEN toxic = 1 THEN {TOXIC} WHEN quality = 0 THEN {JUNK}
        WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END AS grade"""
    return labels.selectExpr("doc_id", grade_sql)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int = len(GRADES),
    max_rated: int = 10_000,
    min_evidence: float = 12.0,
    penalty: float = 0.3,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on ``ratings``, which map ``doc_id`` to a ``grade`` from 0 to ``n_grades - 1``.

    Training uses a seeded uniform sample of at most ``max_rated`` rated documents. Most words are
    uninformative, so a feature is kept only if it distinguishes one grade from the higher grades
    with a G-test statistic of at least ``min_evidence``.

    Ratings with a null id, a null or out-of-range grade, or no matching document are ignored, and
    duplicate ratings count once. With no ratings, every text with words is predicted to be good.
    """
    sample_key = F.xxhash64("doc_id", "grade", F.lit(seed))
    sampled_ratings = (
        ratings.select("doc_id", F.col("grade").cast("int"))
        .filter(F.col("grade").between(0, n_grades - 1))
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_rated)
    )
    features = map_texts(
        lambda texts: extract_hashed_features(texts).to_arrow(), "array<int>"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ratings), "doc_id")
        .select(sample_key.alias("draw"), "grade", features.alias("features"))
        .distinct()
        .orderBy("draw", "features")
        .limit(max_rated)
        .toArrow()
    )
    grades = sample["grade"].to_numpy()
    selected_features = _select_informative_features(
        RaggedArray.from_arrow(sample["features"]), grades, min_evidence
    )
    return QualityModel(
        fit_ordinal(selected_features, np.eye(n_grades)[grades], N_FEATURES, penalty)
    )


def extract_hashed_features(texts: pa.Array) -> RaggedArray:
    """Extract hashed words and stems, plus thresholded character-class and repetition ratios."""
    words = hash_words(texts, NON_ALPHANUMERIC)
    text_bytes = to_utf8_bytes(texts)
    ratios = [1 - variety(words), _repeated_word_ratio(words)]
    for char_class in _CHARACTER_CLASSES:
        mask = text_bytes.values.tobytes().translate(
            bytes(chr(c) in char_class for c in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        ratios.append(
            np.diff(np.searchsorted(positions, text_bytes.offsets))
            / np.maximum(text_bytes.lengths, 1)
        )
    exceeds_threshold = np.hstack(
        [ratio[:, None] > _RATIO_THRESHOLDS for ratio in ratios]
    )
    rows, ratio_features = np.nonzero(exceeds_threshold & (words.lengths > 0)[:, None])
    stems = hash_words(texts, NON_ALPHANUMERIC, STEM_BYTES)
    word_features = (
        np.column_stack([words.values, stems.values]) % WORD_FEATURES
    ).astype(np.int32)
    values = np.insert(
        word_features.ravel(),
        2 * words.offsets[rows + 1],
        WORD_FEATURES + ratio_features,
    )
    lengths = 2 * words.lengths + np.bincount(rows, minlength=len(words))
    return RaggedArray(values, lengths_to_offsets(lengths)).distinct()


def _repeated_word_ratio(words: RaggedArray) -> np.ndarray:
    """Return the fraction of each text's words that repeat the previous word."""
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    return words.sum(is_repeat.astype(np.int32)) / np.maximum(words.lengths, 1)


def _select_informative_features(
    features: RaggedArray, grades: np.ndarray, min_evidence: float
) -> RaggedArray:
    """Keep features that a G-test finds more frequent in some grade than in the higher grades."""
    feature_ids, columns = np.unique(features.values, return_inverse=True)
    value_grades = np.repeat(grades, features.lengths)
    is_informative = np.zeros(len(feature_ids), bool)
    for grade in np.unique(grades)[:-1]:
        base_rate = np.sum(grades == grade) / np.sum(grades >= grade)
        class_masks = (value_grades == grade, value_grades > grade)
        observed = np.array(
            [
                np.bincount(columns[mask], minlength=len(feature_ids))
                for mask in class_masks
            ]
        )
        expected = np.outer([base_rate, 1 - base_rate], np.maximum(observed.sum(0), 1))
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(0)
        is_informative |= (observed[0] > expected[0]) & (g_statistic >= min_evidence)
    return features.filter(is_informative[columns])
