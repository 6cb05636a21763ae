"""Candidate generation for an edit-similarity join with full recall, using only the DataFrame API.

The longer line of a pair is split into more segments than its maximum edit distance. Each edit
affects at most one segment, so by the pigeonhole principle the remaining segments also occur in
the shorter line, near their original positions (Li, Deng, Wang and Feng, 2011). Unrelated lines
occasionally share a segment, so the join is quadratic in the number of lines of similar length.
Few of those pairs share enough segments to become candidates.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Requiring at least two matching segments filters out most chance matches between short lines.
_EXTRA_SEGMENTS = 2


def max_edit_distance_sql(length: str, min_similarity: float) -> str:
    """Build SQL for the maximum edit distance of a similar pair, given its longer ``length``."""
    return f"int({length} * (1 - {min_similarity:.6f}))"


def find_candidate_pairs(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return cross-group candidate line pairs (``a``, ``b``), a superset of the similar pairs.

    ``lines`` has a unique ``line`` key, ``text`` and ``group``. The join key is the segment hash
    plus the shorter line's length bucket (``band``) and position bucket (``cell``).
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    log_growth = math.log1p(max(1 - min_similarity, 0.01) / 2)

    def band_sql(length: str) -> str:
        return f"int(ln({length}) / {log_growth}D)"

    def width_sql(length: str) -> str:
        n_segments = (
            f"{max_edit_distance_sql(length, min_similarity)} + {_EXTRA_SEGMENTS}"
        )
        return f"greatest(int({length} div ({n_segments})), 1)"

    cell_size = f"int(exp(band * {log_growth}D) * {log_growth}D) + 1 AS cell_size"
    candidate_lengths = f"sequence(length, int(length / {min_similarity:.6f}))"
    segment_hash = "xxhash64(slice(letters, at + 1, width)) AS segment"
    # Each line explodes into hundreds of rows, so spread even a small table across all cores.
    n_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism, len(lines.inputFiles())
    )
    # Split into characters because arrays, unlike strings, support constant-time indexing.
    lines = lines.repartition(n_partitions, "line").selectExpr(
        "line", "group", "length(text) AS length", "split(text, '') AS letters"
    )
    shorter_substrings = (
        lines.selectExpr("*", f"{band_sql('length')} AS band")
        .selectExpr(
            "*",
            cell_size,
            f"explode(array_distinct(transform({candidate_lengths}, n -> {width_sql('n')}))) AS width",
        )
        .filter("width <= length")
        .selectExpr("*", "explode(sequence(0, length - width)) AS at")
        .selectExpr(
            "line",
            "group",
            "length",
            "at",
            segment_hash,
            "band",
            "at div cell_size AS cell",
        )
    )
    first_cell = "greatest(at - least(no, allowed), 0) div cell_size"
    last_cell = "(at + least(no, n_segments - 1 - no, allowed div 2)) div cell_size"
    longer_segments = (
        lines.selectExpr(
            "*", f"{max_edit_distance_sql('length', min_similarity)} AS allowed"
        )
        .filter("allowed > 0")
        .selectExpr("*", f"{width_sql('length')} AS width")
        .selectExpr(
            "*",
            f"explode(sequence({band_sql('length - allowed')}, {band_sql('length')})) AS band",
        )
        .selectExpr("*", cell_size, "int(length div width) AS n_segments")
        .selectExpr("*", "posexplode(sequence(0, length - width, width)) AS (no, at)")
        .selectExpr("*", segment_hash)
        .selectExpr("*", f"explode(sequence({first_cell}, {last_cell})) AS cell")
        .drop("letters")
    )
    # A segment's shift relative to either end of the line is bounded by the edits on that side. At
    # least ``spare`` matching segments have no more edits than segments on each side of them.
    left_shift = "abs(b.at - a.at)"
    right_shift = "abs((b.length - b.at) - (a.length - a.at))"
    return (
        longer_segments.alias("a")
        .hint("merge")
        .join(shorter_substrings.alias("b"), ["segment", "band", "cell"])
        .filter("a.group != b.group")
        .filter("a.length > b.length OR a.length = b.length AND a.line > b.line")
        .filter(
            f"{left_shift} + {right_shift} <= allowed AND {left_shift} <= no AND {right_shift} < n_segments - no"
        )
        .selectExpr("a.line AS a", "b.line AS b", "n_segments - allowed AS spare")
        .groupBy("a", "b", "spare")
        .count()
        .filter(F.col("count") >= F.col("spare"))
        .select("a", "b")
    )
