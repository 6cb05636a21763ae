"""Permutation importance: rank features by the drop in AUC when their values are permuted."""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.evaluation.many_scores import Scored, column_aucs
from ebbtide.functions.columns import complex_literal, quoted
from ebbtide.modeling.classifier import Classifier
from ebbtide.operators.checks import require_columns
from ebbtide.operators.ordered import with_positions
from ebbtide.operators.reshape import slot_name
from ebbtide.settings import DEFAULTS, KEY, TARGET
from ebbtide.sources.scratch import materialize

# Sentinel for both the repetition holding the original rows and the unpermuted baseline slot.
_UNPERMUTED = -1


def compute_permutation_importance(
    models: Classifier | Mapping[str, Classifier],
    df: DataFrame,
    repetitions: int = 5,
    seed: int = DEFAULTS.seed,
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Compute permutation importance for a fitted model or a mapping of named models.

    Returns one row per ``model``, ``feature`` and ``repetition``. ``permuted_auc`` is the AUC after
    permuting the feature's values, including nulls, across all ``n`` labelled rows. ``importance``
    is the mean drop from ``base_auc``, and ``importance_rank`` ranks it in descending order with
    ties broken by feature name.

    Permutations depend on the seed and the unique ``keys``, not on row order or partitioning. All
    permuted variants of a row are generated and scored in one task and are never materialised.
    """
    if repetitions < 1:
        raise ValueError(
            f"a permutation needs at least one repetition, got {repetitions}"
        )
    models = models if isinstance(models, Mapping) else {models.family: models}
    features = list(
        dict.fromkeys(chain(*(model.features for model in models.values())))
    )
    require_columns(df, [*keys, TARGET, *features], "the table to permute")
    paired_df = materialize(
        with_permuted_features(df, features, repetitions, seed, keys), "donors"
    )
    variants = [
        {"model": name, "slot": slot}
        for name, model in models.items()
        for slot in [*map(features.index, model.features), _UNPERMUTED]
    ]
    variant = complex_literal(variants, "array<struct<model: string, slot: int>>")[
        F.col("column")
    ]
    auc_df = column_aucs(
        [_score_permutations(paired_df, list(models.values()))]
    ).select(
        variant.alias("version"),
        F.col("member").cast("int").alias("repetition"),
        "n",
        "auc",
    )
    by_model = Window.partitionBy("model")
    by_feature = Window.partitionBy("model", "slot")
    rank_window = by_model.orderBy(F.desc("importance"), "feature")
    return (
        auc_df.select("version.*", "repetition", "n", "auc")
        .withColumn(
            "base_auc",
            F.expr(f"max(IF(slot = {_UNPERMUTED}, auc, NULL))").over(by_model),
        )
        .filter(F.col("slot") != _UNPERMUTED)
        .select(
            *(
                "model",
                slot_name(features).alias("feature"),
                "repetition",
                "n",
                "base_auc",
            ),
            F.col("auc").alias("permuted_auc"),
            F.avg(F.col("base_auc") - F.col("auc"))
            .over(by_feature)
            .alias("importance"),
        )
        .withColumn("importance_rank", F.dense_rank().over(rank_window))
    )


def with_permuted_features(
    df: DataFrame,
    features: Sequence[str],
    repetitions: int,
    seed: int,
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Pair each row's label and ``own`` features with ``donor`` features, once per ``repetition``.

    Rows are numbered in a seeded random order, once for the originals and once per repetition.
    Matching on position yields a uniform permutation and keeps every group small.
    """
    repetition_col = F.explode(F.lit([_UNPERMUTED, *range(repetitions)])).alias(
        "repetition"
    )
    features_col = F.struct(*map(quoted, features)).alias("own")
    hashed_df = df.select(
        F.struct(*keys).alias("key"), TARGET, features_col, repetition_col
    ).withColumn("draw", F.xxhash64(F.lit(seed), "repetition", "key"))
    entry = F.struct("repetition", TARGET, "own")
    return (
        with_positions(hashed_df, ["repetition"], ["draw", "key"])
        .groupBy("position")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            "entries[0] AS taker", f"explode(slice(entries, 2, {repetitions})) AS giver"
        )
        .selectExpr(
            "giver.repetition", f"taker.{TARGET}", "taker.own", "giver.own AS donor"
        )
    )


def _score_permutations(paired_df: DataFrame, models: Sequence[Classifier]) -> Scored:
    """Define each model's scores: one per permuted feature, then the unpermuted baseline."""
    inputs = list(dict.fromkeys(chain(*(model.encoding.inputs() for model in models))))
    scorers = [
        (model.arrays, list(map(inputs.index, model.encoding.inputs())))
        for model in models
    ]

    def score_batch(batch: np.ndarray) -> np.ndarray:
        original, permuted = np.hsplit(batch, 2)
        return np.hstack(
            [
                model.swapped_probabilities(original[:, cols], permuted[:, cols])
                for model, cols in scorers
            ]
        )

    def encode(df: DataFrame) -> DataFrame:
        array_expr = f"array({', '.join(inputs)})"
        return (
            df.selectExpr(
                f"struct(repetition, {TARGET}) AS _case", "donor AS _donor", "own.*"
            )
            .selectExpr("_case", f"{array_expr} AS _own", "_donor.*")
            .selectExpr("_case.*", "_own", f"{array_expr} AS _donor")
        )

    exprs = [
        f"{side}[{index}]"
        for side in ("_own", "_donor")
        for index in range(len(inputs))
    ]
    return Scored(paired_df, {"repetition": "repetition"}, exprs, score_batch, encode)
