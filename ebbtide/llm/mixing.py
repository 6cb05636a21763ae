"""Mix sources to target weights: whole epochs first, then a quality-weighted sample.

Sampling follows Efraimidis and Spirakis (2006). Each document's key is an exponential random
variate divided by its quality. Taking a source's documents in ascending key order is then weighted
sampling without replacement, and a prefix sum of their sizes gives the budget cutoff.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.arrays import map_texts, to_struct_array
from ebbtide.llm.rows import pack_rows, store, unpack_rows
from ebbtide.llm.words import hash_words, variety
from ebbtide.operators.ordered import running_totals, with_positions

MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class Mixture:
    """Configuration for how much to sample from each source.

    A total of ``budget`` times the corpus size is allocated in proportion to ``weights``: either a
    table of ``source`` and ``weight``, or a sequence cycled over the sources in code point order,
    nulls last. Each source is capped at ``max_epochs`` times its size, and any excess is
    redistributed among the other sources by weight.
    """

    weights: Sequence[float] | DataFrame = (1,)
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42


def word_count_and_diversity() -> Column:
    """Return a struct of a text's word count (``size``) and bigram diversity (``quality``)."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        return to_struct_array(size=words.lengths, quality=variety(words))

    return map_texts(compute_metrics, "size long, quality double")


def plan_mixture(
    docs: DataFrame, mixture: Mixture, metrics: Column | None = None
) -> DataFrame:
    """Return one row per input row, with the number of ``copies`` to include in the mixture.

    Also returns ``doc_id``, ``source``, ``size``, ``quality``, ``source_size`` and the source's
    ``target``. ``metrics`` is a struct of ``size`` and ``quality``, by default
    ``word_count_and_diversity``. Each source's total is within half a document of its target.

    A null source is treated as a separate source, and sources without a positive weight contribute
    nothing. A null text or size counts as 0. Rows with a null, NaN or non-positive quality are
    sampled last. Duplicate rows get the same key, so they are included or excluded together. The
    result depends on the seed but not on row order or partitioning. Very long texts count in full
    and are never truncated. Other columns are ignored. Empty input returns no rows.
    """
    doc_metrics = store(
        _with_sampling_columns(docs, mixture, metrics).drop("row"), "measures"
    )
    return _with_copies(doc_metrics, _compute_quotas(doc_metrics, mixture)).select(
        "doc_id", "stratum.source", "size", "quality", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, metrics: Column | None = None
) -> DataFrame:
    """Return the mixed dataset, with each full input row repeated as ``plan_mixture`` specifies."""
    rows = _with_sampling_columns(docs, mixture, metrics)
    quotas = _compute_quotas(store(rows.drop("row"), "measures"), mixture)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return unpack_rows(_with_copies(rows, quotas).select("row", repeats))


def _with_sampling_columns(
    docs: DataFrame, mixture: Mixture, metrics: Column | None
) -> DataFrame:
    """Return the packed rows with their ``size``, ``quality`` and sampling ``key``."""
    metrics = word_count_and_diversity() if metrics is None else metrics
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id", "size"), 12)
    uniform = (bits + 0.5) / float(1 << 52)
    return (
        pack_rows(docs, measure=metrics)
        .select(
            "row",
            "row.doc_id",
            F.struct("row.source").alias("stratum"),
            F.greatest(F.col("measure.size").cast("long"), F.lit(0)).alias("size"),
            F.greatest(F.nanvl("measure.quality", F.lit(0)), F.lit(MIN_QUALITY)).alias(
                "quality"
            ),
        )
        .withColumn("key", -F.log(uniform) / F.col("quality"))
    )


def _with_copies(doc_metrics: DataFrame, quotas: DataFrame) -> DataFrame:
    sampled = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return doc_metrics.join(quotas, "stratum").withColumn(
        "copies", F.col("epochs") + sampled
    )


def _compute_quotas(doc_metrics: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's target, whole ``epochs`` and sampling cutoff (``last_key``)."""
    sizes = store(
        doc_metrics.groupBy("stratum").agg(F.sum("size").alias("source_size")),
        "sources",
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = _allocate_budget(
        _with_source_weights(sizes, mixture.weights), mixture
    ).withColumn("epochs", epochs)
    targets = store(targets, "targets")

    draws = store(
        doc_metrics.groupBy("stratum", "key").agg(F.sum("size").alias("size")), "draws"
    )
    cutoffs = (
        running_totals(draws, ["stratum"], ["key"], ["size"])
        .join(targets, "stratum")
        .filter("cum_size - size / 2 < target - epochs * source_size")
        .groupBy("stratum")
        .agg(F.max("key").alias("last_key"))
    )
    return store(targets.join(cutoffs, "stratum", "left"), "quotas")


def _with_source_weights(
    sizes: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        by_source = weights.groupBy(F.struct("source").alias("stratum"))
        sizes = sizes.join(
            by_source.agg(F.max("weight").alias("weight")), "stratum", "left"
        )
        weight = F.col("weight")
    else:
        sizes = sizes.withColumn("unnamed", F.col("stratum.source").isNull())
        sizes = with_positions(sizes, [], ["unnamed", "stratum"])
        weight_cycle = F.array(*(F.lit(float(weight)) for weight in weights))
        weight = F.get(weight_cycle, (F.col("position") % len(weights)).cast("int"))
    weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    return sizes.select("stratum", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the budget in proportion to weight, subject to per-source caps (water-filling).

    Sources reach their caps in ascending order of size per unit of weight. For each source, compute
    the allocation per unit of weight if only the preceding sources were capped. The maximum of
    these rates is the actual rate.
    """
    sources = store(sources, "weights")
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    active = sources.filter("weight > 0").withColumn(
        "depth", F.try_divide("source_size", "weight")
    )
    ordered = running_totals(
        active, [], ["depth", "stratum"], ["source_size", "weight"]
    )
    capped_size = mixture.max_epochs * (F.col("cum_source_size") - F.col("source_size"))
    uncapped_weight = F.col("total_weight") - F.col("cum_weight") + F.col("weight")
    rate = (
        ordered.agg(
            F.max((mixture.budget * corpus_size - capped_size) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    target = F.least(
        float(mixture.max_epochs) * F.col("source_size"), rate * F.col("weight")
    )
    return sources.select("stratum", "source_size", target.alias("target"))
