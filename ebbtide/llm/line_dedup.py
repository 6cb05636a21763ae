"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.components import connected_components
from ebbtide.llm.edit_bounds import flag_similar_pairs
from ebbtide.llm.rows import (
    materialize_lookup_table,
    pack_rows,
    row_key,
    store,
    unpack_rows,
)
from ebbtide.llm.segment_join import max_edit_distance_sql, find_candidate_pairs
from ebbtide.llm.simhash import BLOCK_BITS, hamming_distance, simhash
from ebbtide.operators.skew import hot_keys, salted_join

# Pairs of lines whose fingerprints differ in at most this many blocks are never missed.
RADIUS = 3

# Lines that share a block by chance differ in about half of their remaining bits.
MAX_DIFFERING_BITS = 0.4

_DOCUMENT = ["doc_id", "text_hash"]
_PLACE = [*_DOCUMENT, "line_no"]

# Match runs of space-separated words. Listing the Latin-1 characters explicitly lets the regex
# engine use a lookup table for them instead of the slower Unicode letter check.
_LATIN = "".join(
    char for char in map(chr, range(256)) if char.islower() or char.isdecimal()
)
_PHRASE = rf"(?U)((?:[{_LATIN} ]+|\w+)++)\W*"


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.93,
    n_blocks: int = 12,
    exact: bool = False,
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each group of similar lines.

    Each line is normalised to its lower-case words joined by spaces, and identified by a 64-bit
    hash of the result. Two lines are a candidate pair if their SimHashes differ in at most
    ``RADIUS`` of ``n_blocks`` blocks. Each line is also paired with the most frequent line sharing
    each of its blocks, which finds matches well beyond that radius. Candidates match if
    ``1 - edit distance / longer length`` is at least ``min_similarity``. In each connected
    component, the occurrence with the smallest ``doc_id`` and line number is kept.

    The defaults give over 90% recall of matching pairs. A lower similarity, or a script without
    spaces, needs more blocks or ``exact``. The latter adds the segment join, which has full recall
    but is quadratic in the number of lines.

    Returns every input row with duplicate lines removed from ``text`` and their zero-based line
    numbers in ``removed_lines``. An existing column of that name is replaced; other columns pass
    through. Lines are split on line feeds, and lines without words are always kept. Null and empty
    texts are unchanged. Very long lines are compared in full, which is slow only for related lines
    that turn out not to match. Null ids sort first. Duplicate rows count as one document and all
    get the same result. Empty input returns no rows.
    """
    occurrences = store(_extract_line_occurrences(docs, n_blocks), "line-occurrences")
    groups = _group_by_simhash(docs, occurrences, min_similarity, n_blocks)
    if exact:
        texts = _fetch_texts(docs, occurrences)
        candidates = find_candidate_pairs(_with_group(texts, groups), min_similarity)
        groups = _merge(
            groups,
            _filter_similar_pairs(
                store(candidates, "line-candidates"), texts, min_similarity
            ),
        )
    removals = materialize_lookup_table(
        _find_lines_to_remove(occurrences, groups.toDF("line", "group")),
        "removed-lines",
    )

    kept_lines = F.filter(
        F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i)
    )
    deduped_text = F.when(F.col("removed").isNotNull(), F.concat_ws("\n", kept_lines))
    return unpack_rows(
        pack_rows(docs, key=row_key()).join(removals, "key", "left"),
        text=F.coalesce(deduped_text, "row.text"),
        removed_lines=F.coalesce("removed", F.array()),
    )


def _with_normalised_text(lines: DataFrame, text: Column) -> DataFrame:
    """Set ``text`` to the lower-case words of a line, joined by single spaces."""
    phrases = F.regexp_extract_all(F.lower(text), F.lit(_PHRASE), 1)
    collapsed = F.expr(
        "IF(contains(text, '  '), regexp_replace(text, '  +', ' '), text)"
    )
    return lines.withColumn("text", F.trim(F.concat_ws(" ", phrases))).withColumn(
        "text", collapsed
    )


def _extract_line_occurrences(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Return the location, hash (``line``), ``length`` and fingerprint of each line with words."""
    lines = (
        docs.select(row_key().alias("key"), "text")
        .select(
            "key.*", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "text")
        )
        .filter(F.col("text").rlike(r"(?U)\w"))
    )
    lines = _with_normalised_text(lines, F.col("text")).selectExpr(
        *_PLACE,
        "split(text, ' ') AS words",
        "xxhash64(text) AS line",
        "length(text) AS length",
    )
    return simhash(lines, [*_PLACE, "line", "length"], "words", n_blocks)


def _group_by_simhash(
    docs: DataFrame, occurrences: DataFrame, min_similarity: float, n_blocks: int
) -> DataFrame:
    """Return the connected components of the SimHash candidate pairs that match.

    Lines that share a block form a bucket, and are first compared with its most frequent line, the
    anchor. This groups a large cluster of near-duplicates without verifying every pair. By the
    pigeonhole principle, two lines within the radius also share a bucket that is among the
    ``RADIUS + 1`` smallest of both. Only in those buckets are the lines outside the largest group
    compared with the rest. A variant too different from its cluster to match has that many buckets
    of its own, so it is not compared with the cluster again.
    """

    def filter_candidates(pairs: DataFrame) -> DataFrame:
        max_edits = max_edit_distance_sql(
            "greatest(a.length, b.length)", min_similarity
        )
        differing_bits = hamming_distance("a.fingerprint", "b.fingerprint", n_blocks)
        candidates = (
            pairs.filter(f"abs(a.length - b.length) <= {max_edits}")
            .filter(differing_bits <= MAX_DIFFERING_BITS * BLOCK_BITS * n_blocks)
            .selectExpr("least(a.line, b.line) AS a", "greatest(a.line, b.line) AS b")
        )
        return store(candidates.distinct(), "line-candidates")

    lines, members = _find_shared_buckets(occurrences)
    anchor_pairs = filter_candidates(_pair_with_anchors(members, lines))
    non_anchors = _keep_smallest_buckets(members).filter("line != anchor AND size > 2")
    non_anchors = store(non_anchors.select("bucket", "line"), "close-lines")
    line_ids = anchor_pairs.select(F.explode(F.array("a", "b")).alias("line"))
    line_ids = materialize_lookup_table(
        line_ids.union(non_anchors.select("line")).distinct(), "compared-lines"
    )
    texts = _fetch_texts(docs, lines.join(line_ids, "line", "semi"))
    groups = connected_components(
        _filter_similar_pairs(anchor_pairs, texts, min_similarity)
    )
    cross_pairs = filter_candidates(
        _pair_across_groups(_with_group(non_anchors, groups), lines)
    )
    return _merge(groups, _filter_similar_pairs(cross_pairs, texts, min_similarity))


def _find_shared_buckets(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each line that shares a bucket, and those buckets' members.

    Each member has its bucket's ``size`` and ``anchor``, and its line's count of distinct
    ``blocks``. Fingerprints are kept only on the lines, to avoid shuffling them once per block.
    """
    entries = occurrences.select("line", F.explode_outer("fingerprint").alias("bucket"))
    # Nearly all buckets hold one line, so send only the bucket and line through the large shuffle.
    is_shared = F.expr("min(line) < max(line) AS shared")
    shared_buckets = entries.groupBy("bucket").agg(is_shared).filter("shared")
    shared_buckets = materialize_lookup_table(
        shared_buckets.select("bucket"), "buckets"
    )
    line_ids = materialize_lookup_table(
        entries.join(shared_buckets, "bucket").select("line").distinct(), "sharers"
    )
    example = F.min(F.struct(*_PLACE, "length", "fingerprint")).alias("example")
    lines = (
        occurrences.join(line_ids, "line")
        .groupBy("line")
        .agg(F.count("*").alias("n"), example)
    )
    lines = store(lines.selectExpr("line", "n AS copies", "example.*"), "sharing-lines")
    members = (
        lines.selectExpr("line", "copies", "array_distinct(fingerprint) AS own")
        .selectExpr("line", "copies", "own", "size(own) AS blocks")
        .selectExpr("line", "copies", "blocks", "explode_outer(own) AS bucket")
    )
    anchor = F.expr("max(struct(copies, line)).line AS anchor")
    size = F.count("*").alias("size")
    bucket_stats = (
        members.join(shared_buckets, "bucket").groupBy("bucket").agg(anchor, size)
    )
    members = members.join(materialize_lookup_table(bucket_stats, "anchors"), "bucket")
    return lines, store(members.drop("copies"), "bucket-lines")


def _pair_with_anchors(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct pairs of a line ``a`` and an anchor ``b`` of one of its buckets."""
    pairs = members.filter("line != anchor").select("line", "anchor").distinct()
    pairs = store(pairs, "anchor-pairs")
    features = lines.select("line", F.struct("line", "length", "fingerprint"))
    a = pairs.join(features.toDF("line", "a"), "line")
    b = features.toDF("anchor", "b")
    return salted_join(a, b, "anchor", hot_keys(pairs, "anchor"))


def _pair_across_groups(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Per bucket, pair each line ``b`` outside the largest group with other groups' lines ``a``."""
    members = store(members, "crowded-buckets")
    sizes = members.groupBy("bucket", "group").count().groupBy("bucket")
    largest = sizes.agg(
        F.max(F.struct("count", "group")).alias("main"), F.count("*").alias("n")
    )
    mixed_buckets = materialize_lookup_table(largest.filter("n > 1"), "divided-buckets")
    members = store(
        members.join(mixed_buckets, "bucket").join(lines, "line"), "divided-members"
    )
    a, b = (
        side.select(
            "bucket", F.struct("line", "group", "length", "fingerprint").alias(name)
        )
        for side, name in ((members, "a"), (members.filter("group != main.group"), "b"))
    )
    return salted_join(a, b, "bucket", hot_keys(members, "bucket")).filter(
        "a.group != b.group"
    )


def _keep_smallest_buckets(members: DataFrame) -> DataFrame:
    """Keep each line's ``RADIUS + 1`` smallest buckets; singleton buckets count towards that."""
    by_line = Window.partitionBy("line")
    n_singletons = F.col("blocks") - F.count("*").over(by_line)
    rank = n_singletons + F.row_number().over(by_line.orderBy("size", "bucket"))
    return (
        members.withColumn("rank", rank)
        .filter(F.col("rank") <= RADIUS + 1)
        .drop("rank")
    )


def _with_group(lines: DataFrame, groups: DataFrame) -> DataFrame:
    grouped = lines.join(groups.toDF("line", "group"), "line", "left")
    return grouped.withColumn("group", F.coalesce("group", "line"))


def _merge(groups: DataFrame, edges: DataFrame) -> DataFrame:
    return groups if edges.isEmpty() else connected_components(groups.union(edges))


def _fetch_texts(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the normalised ``text`` of each ``line``, read from its first given occurrence."""
    lines = occurrences.groupBy("line").agg(F.min(F.struct(*_PLACE)).alias("place"))
    lines_by_doc = lines.groupBy(F.col("place").dropFields("line_no").alias("key")).agg(
        F.collect_list("line").alias("lines"),
        F.collect_list("place.line_no").alias("numbers"),
    )
    texts = (
        docs.select(row_key().alias("key"), "text")
        .join(materialize_lookup_table(lines_by_doc, "wanted-lines"), "key")
        .withColumn("parts", F.split("text", "\n"))
        .select(
            "parts", F.inline(F.arrays_zip("lines", "numbers")).alias("line", "line_no")
        )
    )
    texts = _with_normalised_text(texts, F.get("parts", "line_no")).select(
        "line", "text"
    )
    return store(texts.distinct(), "line-texts")


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the line pairs (``a``, ``b``) whose edit similarity is at least ``min_similarity``."""
    text_pairs = pairs.join(texts.toDF("a", "a_text"), "a").join(
        texts.toDF("b", "b_text"), "b"
    )
    flagged_pairs = store(flag_similar_pairs(text_pairs, min_similarity), "line-pairs")
    return flagged_pairs.filter("similar").drop("similar")


def _find_lines_to_remove(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    """Return, per document ``key``, the numbers of the lines that are not first in their group."""
    exact_dups = (
        occurrences.groupBy("line").count().filter("count > 1").select("line", "line")
    )
    dup_groups = (
        groups.union(exact_dups).groupBy("line").agg(F.min("group").alias("group"))
    )
    duplicates = occurrences.join(
        materialize_lookup_table(dup_groups, "repeated-lines"), "line"
    )
    duplicates = store(duplicates.select(*_PLACE, "group"), "rival-lines")
    first_occurrences = duplicates.groupBy("group").agg(
        F.min(F.struct(*_PLACE)).alias("keeper")
    )
    return (
        duplicates.join(materialize_lookup_table(first_occurrences, "keepers"), "group")
        .filter(F.struct(*_PLACE) != F.col("keeper"))
        .groupBy(F.struct(*_DOCUMENT).alias("key"))
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )
