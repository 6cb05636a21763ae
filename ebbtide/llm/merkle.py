"""Merkle manifests: one root hash that commits to a dataset, and an inclusion proof for each row.

The leaves of each group are numbered and split into *blocks*, each a complete subtree of bounded
size. Within a block, every row holds its ancestor at the current level, so that node's siblings
are at fixed row offsets. ``lag`` and ``lead`` fetch them, masked by the node's slot in its run of
siblings and by the run's length, and the run's first row computes the parent hash. All levels of a
block share one shuffle and one sort. The block roots are the leaves of the next tier, which has
about 250 times fewer rows, so no window partition exceeds one block however large a group is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import as_column
from ebbtide.llm.rows import pack_rows, store, unpack_rows
from ebbtide.operators.checks import count_rows_per_key
from ebbtide.operators.ordered import with_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCK_LEAVES = 256

# Each proof step holds the digests of the node's left and right siblings, concatenated per side.
_PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as '<byte count>:<text>' ('-' if null)."""
    texts = (as_column(field).cast("string") for field in fields)
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    fanout: int = 2,
    **extra_columns: Column,
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and extra columns.

    Within each ``group``, leaves are sorted by id. Every run of ``fanout`` nodes, including a
    shorter final run, is replaced by the hash of its concatenated hex digests until one node
    remains: the group's subroot. The subroots, sorted by group with nulls first, are hashed into
    the root in the same way. The proof has one step per level, from the leaf up; see
    ``verify_proofs``.

    Any field may be null, which hashes differently from an empty string. Very long texts are hashed
    in full. Null ids sort first, and duplicate ids are ordered by leaf digest. Each duplicate row
    gets its own leaf. Other columns are ignored. Empty input returns no rows and has no root.
    """
    if fanout < 2:
        raise ValueError(f"a node needs at least two children, got {fanout}")
    entry = F.struct(
        "doc_id", *(column.alias(name) for name, column in extra_columns.items())
    )
    leaves = docs.select(
        F.struct(F.col(group).alias("name")).alias("tree"),
        "doc_id",
        leaf_digest(fields).alias("node"),
        entry.alias("entry"),
    )
    numbered = with_positions(store(leaves, "leaves"), ["tree"], ["doc_id", "node"])
    leaf_proofs, subroots = _build_trees(numbered.drop("doc_id"), fanout)

    groups = subroots.select(
        F.lit(0).alias("tree"), F.col("tree").alias("entry"), "node"
    )
    subroot_proofs, _ = _build_trees(
        with_positions(groups, ["tree"], ["entry"]), fanout
    )
    subroot_proofs = subroot_proofs.selectExpr(
        "entry AS tree", "proof AS last_steps", "top AS root"
    )
    return leaf_proofs.join(store(subroot_proofs, "subroots"), "tree").select(
        "entry.*",
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("proof", "last_steps").alias("proof"),
    )


def verify_proofs(manifest: DataFrame, leaf: Column | str = "leaf") -> DataFrame:
    """Add ``folded_root``, computed from ``leaf`` and its proof, and a ``verified`` flag.

    A row is verified if its ``folded_root`` equals its ``root``.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    folded = manifest.withColumn("folded_root", F.aggregate("proof", leaf, hash_parent))
    return folded.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.concat_ws("", siblings), 256)


def audit_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Add a ``verified`` flag: whether the manifest proves the row's inclusion under ``root``.

    Only the root has to be trusted. Modified or added rows fail verification, but duplicates of a
    verified row pass. An existing ``verified`` column is replaced; other columns pass through.
    """
    proven = (
        verify_proofs(manifest)
        .filter(F.col("folded_root") == root)
        .select("leaf")
        .distinct()
    )
    joined = pack_rows(docs, leaf=leaf_digest(fields)).join(
        store(proven.withColumn("proven", F.lit(True)), "proven"), "leaf", "left"
    )
    return unpack_rows(joined, verified=F.col("proven").isNotNull())


def diff_against_manifest(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return one row per ``doc_id`` that differs between ``docs`` and a trusted manifest.

    Unlike ``audit_documents``, this also detects missing and duplicated rows. ``n_missing`` counts
    leaves without a row and ``n_extra`` counts rows without a leaf, making ``change`` 'removed',
    'added' or, if both occur, 'changed'. Null ids are reported together. Other columns are ignored,
    and either table may be empty. Only digests are shuffled, with duplicates pre-aggregated.
    """
    actual = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    counts = count_rows_per_key(
        {"listed": manifest, "found": actual}, ["doc_id", "leaf"]
    )
    mismatches_by_id = counts.filter("listed != found").groupBy("doc_id")
    change = "CASE 0 WHEN n_extra THEN 'removed' WHEN n_missing THEN 'added' ELSE 'changed' END"
    return mismatches_by_id.agg(
        F.expr("sum(greatest(listed - found, 0)) AS n_missing"),
        F.expr("sum(greatest(found - listed, 0)) AS n_extra"),
    ).withColumn("change", F.expr(change))


def _build_trees(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Build a Merkle tree per ``tree`` from nodes with ``position`` and ``group_size`` columns.

    Returns the nodes with their ``proof`` and root (``top``), and the root ``node`` of each tree.
    """
    nodes = store(nodes, "merkle-nodes")
    max_group_size, levels = nodes.agg(F.max("group_size")).first()[0] or 1, 0
    while fanout**levels < min(max_group_size, BLOCK_LEAVES):
        levels += 1
    span = fanout**levels
    proofs = nodes.selectExpr("*", f"position div {span} AS block", "node AS top")
    for level in range(levels):
        proofs = _build_parent_level(proofs, fanout, level)
    steps = F.array(*(f"step{level}" for level in range(levels))).cast(_PROOF)
    proofs = proofs.select(
        *nodes.columns, "block", "top", F.array_compact(steps).alias("proof")
    )
    block_roots = proofs.filter(f"position % {span} = 0").selectExpr(
        "tree",
        "top AS node",
        "block AS position",
        f"(group_size - 1) div {span} + 1 AS group_size",
    )
    if max_group_size <= span:
        return proofs, block_roots
    upper_proofs, roots = _build_trees(block_roots, fanout)
    upper_proofs = upper_proofs.selectExpr(
        "tree", "position AS block", "proof AS further", "top"
    )
    joined = proofs.drop("top").join(
        upper_proofs.hint("shuffle_hash"), ["tree", "block"]
    )
    return (
        joined.withColumn("proof", F.concat("proof", "further")).drop("further"),
        roots,
    )


def _build_parent_level(rows: DataFrame, fanout: int, level: int) -> DataFrame:
    """Replace each row's ``top`` with its parent, and add the proof step as ``step<level>``.

    If a tree is already reduced to one node, ``top`` is unchanged and the step is null.
    """
    by_block = Window.partitionBy("tree", "block").orderBy("position")
    whole_block = by_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    width = fanout**level
    index = F.expr(f"position div {width}")
    count = F.expr(f"(group_size - 1) div {width} + 1")
    slot = index % fanout
    run_length = F.least(F.lit(fanout), count - (index - slot))

    def left_sibling(offset: int) -> Column:
        return F.when(slot >= offset, F.lag("top", offset * width).over(by_block))

    def right_sibling(offset: int) -> Column:
        # A tree's last node may span too few rows for lead() to reach, so fall back to last().
        options = F.lead("top", offset * width).over(by_block), F.last("top").over(
            whole_block
        )
        return F.when(slot + offset < run_length, F.coalesce(*options))

    before = F.concat_ws("", *map(left_sibling, range(fanout - 1, 0, -1))).alias(
        "before"
    )
    after = F.concat_ws("", *map(right_sibling, range(1, fanout))).alias("after")
    step = f"step{level}"
    is_first = F.col("position") % (width * fanout) == 0
    parent = F.when(is_first, F.sha2(F.concat("top", f"{step}.after"), 256))
    fill_window = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_step = rows.withColumn(step, F.when(count > 1, F.struct(before, after)))
    return with_step.withColumn(
        "top", F.coalesce(F.last(parent, True).over(fill_window), "top")
    )
