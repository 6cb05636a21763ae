"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated first. The distinct sets are partitioned into
neighbourhoods, which serve as the initial regions of the metric join, and the resulting links are
grouped into connected components.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.arrays import map_texts, to_struct_array
from ebbtide.llm.components import connected_components
from ebbtide.llm.metric_join import TASK_CAPACITY, metric_join
from ebbtide.llm.neighbourhoods import find_neighbourhoods, hash_sets
from ebbtide.llm.rows import (
    materialize_lookup_table,
    pack_rows,
    row_key,
    store,
    unpack_rows,
)
from ebbtide.llm.words import mix64, shingle_sets


def find_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    capacity: int = TASK_CAPACITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set
    holds its distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if
    it is shorter. Shingles are compared by 64-bit hash. Two rows are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``n_links`` is the number of other rows
    linked to a row, and ``component_id`` is the smallest id in its connected component, including
    its own.

    Rows with null text or no words have no links. Duplicate rows link to each other. A row with a
    null id is linked normally, but non-null ids take precedence as ``component_id``. Other columns
    are ignored, and empty input produces no rows. ``capacity`` controls task size and does not
    affect the result. Long texts are compared on all of their shingles.
    """
    groups = _assign_groups(docs, shingle_words, threshold, capacity)
    return groups.select("key.doc_id", "identity.n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_jaccard_groups`` group, with all columns.

    Null ids sort last, and exact duplicates are reduced to one row.
    """
    groups = _assign_groups(docs, shingle_words, threshold, TASK_CAPACITY)
    canonical_keys = store(
        groups.filter(F.col("key") == F.col("first")).select("key"), "kept"
    )
    rows = pack_rows(docs, key=row_key()).dropDuplicates(["key"])
    return unpack_rows(rows.join(canonical_keys, "key", "left_semi"))


def _assign_groups(
    docs: DataFrame, shingle_words: int, threshold: float, capacity: int
) -> DataFrame:
    """Return each row's ``key``, set ``identity``, ``n_links`` and its group's ``first`` key."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    to_shingle_sets = partial(shingle_sets, n=shingle_words)

    def compute_set_identity(texts: pa.Array) -> pa.Array:
        sets = to_shingle_sets(texts)
        checksum = sets.sum(mix64(sets.values)).view(np.int64)
        return to_struct_array(
            digest=hash_sets(sets), checksum=checksum, n_shingles=sets.lengths
        )

    texts = docs.select(row_key().alias("key"), "text")
    identity = map_texts(
        compute_set_identity, "digest long, checksum long, n_shingles long"
    )
    rows = store(texts.select("key", identity.alias("identity")), "identities")
    distinct_sets = store(_deduplicate_sets(rows), "distinct-sets")

    n_shingles = rows.agg(F.sum("identity.n_shingles")).first()[0] or 0
    regions = find_neighbourhoods(
        texts.select("text"), to_shingle_sets, n_shingles, min_similarity
    )
    candidates = distinct_sets.join(
        regions, F.col("identity.digest") == F.col("digest")
    ).select("first.key", F.col("neighbourhood").alias("region"), "set_id", "copies")
    shingles = map_texts(lambda batch: to_shingle_sets(batch).to_arrow(), "array<long>")
    candidate_sets = (
        texts.join(materialize_lookup_table(candidates, "candidates"), "key")
        .dropDuplicates(["set_id"])
        .select("region", "set_id", "copies", shingles.alias("elements"))
    )
    groups = _resolve_components(
        distinct_sets, metric_join(candidate_sets, min_similarity, capacity)
    )
    canonical_key = F.coalesce("first.key", "key")
    return rows.join(groups, "identity", "left").withColumns(
        {
            "first": canonical_key,
            "component_id": canonical_key["doc_id"],
            "n_links": F.zeroifnull("n_links"),
        }
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    null_ids_last = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    return (
        rows.filter("identity.n_shingles > 0")
        .groupBy("identity")
        .agg(F.min(null_ids_last).alias("first"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _resolve_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link count and the group's canonical row for each set whose rows have links."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    linked_sets = (
        sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(components, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    linked_sets = store(linked_sets, "linked-sets")
    canonical_rows = linked_sets.groupBy("component").agg(F.min("first").alias("first"))
    groups = linked_sets.drop("first").join(
        materialize_lookup_table(canonical_rows, "firsts"), "component"
    )
    return materialize_lookup_table(
        groups.select("identity", "n_links", "first"), "groups"
    )
