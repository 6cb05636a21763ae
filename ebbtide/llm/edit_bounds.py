"""Exact line similarity checks that use upper bounds to skip most quadratic edit distance work."""

from pyspark.sql import DataFrame

from ebbtide.llm.segment_join import max_edit_distance_sql

# Up to this many allowed edits, computing the edit distance is faster than finding an alignment.
_NARROW_BAND_LIMIT = 200

# Maximum length, in characters, of a gap between alignment anchors that is compared exactly.
_SHORT_TEXT_LIMIT = 1000

# Levenshtein distance from Commons Lang, which ships with Spark. Given a threshold, it visits only
# a band of that width, whereas Spark's ``levenshtein`` rescans up to the band for every character.
_BANDED_LEVENSHTEIN_METHOD = (
    "'org.apache.commons.lang3.StringUtils', 'getLevenshteinDistance'"
)

# Lengths of the word n-grams used as alignment anchors: short ones first, then longer, rarer ones.
_ANCHOR_RUN_LENGTHS = (4, 16)


def flag_similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Flag whether lines ``a`` and ``b`` are ``similar``. ``a_text`` and ``b_text`` must differ.

    Common leading and trailing words are stripped first. Editing the remainder word by word, or gap
    by gap between shared anchors, gives an upper bound on the edit distance in roughly linear time.
    The exact distance is computed, up to the allowed limit, only if neither bound is within it.
    """
    max_length = "greatest(length(a_text), length(b_text))"
    prefix_length_template = (
        "int(array_position(zip_with({}, {}, (v, w) -> v <=> w), false)) - 1"
    )
    suffix_length = f"least({prefix_length_template.format('reverse(x)', 'reverse(y)')}, size(x) - head, size(y) - head)"
    substitution_cost = (
        "IF(v = w, 0, greatest(length(v), length(w)) + int(v IS NULL OR w IS NULL))"
    )
    alignment_within_limit = " OR ".join(
        f"{_alignment_cost_sql(run_length)} <= allowed"
        for run_length in _ANCHOR_RUN_LENGTHS
    )
    is_similar = f"""{_total(f"zip_with(x, y, (v, w) -> {substitution_cost})")} <= allowed
        OR allowed > {_NARROW_BAND_LIMIT} AND ({alignment_within_limit})
        OR {_within_edit_distance_sql(_concat_words_sql("x"), _concat_words_sql("y"))}"""
    return (
        pairs.selectExpr(
            *(
                "a",
                "b",
                f"{max_edit_distance_sql(max_length, min_similarity)} AS allowed",
            ),
            *("split(a_text, ' ') AS x", "split(b_text, ' ') AS y"),
        )
        .selectExpr("*", f"{prefix_length_template.format('x', 'y')} AS head")
        .selectExpr("*", f"{suffix_length} AS tail")
        .selectExpr(
            *("a", "b", "allowed"),
            *(
                f"slice({side}, head + 1, size({side}) - head - tail) AS {side}"
                for side in "xy"
            ),
        )
        .selectExpr("a", "b", f"{is_similar} AS similar")
    )


def _within_edit_distance_sql(left: str, right: str) -> str:
    """Return SQL that checks whether two texts are within ``allowed`` code point edits.

    Java counts a surrogate pair as two characters, so texts containing one fall back to Spark's
    slower ``levenshtein``.
    """
    combined = f"{left} || {right}"
    return f"""IF(octet_length(encode({combined}, 'UTF-16LE')) = 2L * length({combined}),
        int(reflect({_BANDED_LEVENSHTEIN_METHOD}, {left}, {right}, allowed)), levenshtein({left}, {right}, allowed)) >= 0"""


def _alignment_cost_sql(run_length: int) -> str:
    """Return SQL for the edit cost of ``x`` and ``y`` aligned on n-grams occurring once in each."""
    ngram_hashes = " || ".join(
        f"""transform({side}, (word, at) ->
            struct(xxhash64(slice({side}, at + 1, {run_length})) AS run, '{side}' AS side, at AS at))"""
        for side in "xy"
    )
    is_anchor = """mark.side = 'x' AND get(marks, n + 1).side = 'y'
        AND get(marks, n + 1).run = mark.run
        AND NOT (get(marks, n - 1).run <=> mark.run OR get(marks, n + 2).run <=> mark.run)"""
    anchors = f"""sort_array(array_compact(transform(marks, (mark, n) ->
        IF({is_anchor}, array(mark.at, marks[n + 1].at), NULL))))"""
    x_gap, y_gap = (
        _concat_words_sql(f"slice({side}, lo[{i}] + 1, hi[{i}] - lo[{i}])")
        for i, side in enumerate("xy")
    )
    edit_cost = f"""CASE WHEN v = w THEN 0
        WHEN least(length(v), length(w)) > {_SHORT_TEXT_LIMIT} THEN greatest(length(v), length(w))
        ELSE pmod(levenshtein(v, w, allowed), allowed + 2) END"""
    # Crossing anchors cost ``allowed + 1``, the same as a gap whose distance exceeds the limit.
    gap_cost = f"IF(hi[1] < lo[1], allowed + 1, {_let_sql('v', x_gap, _let_sql('w', y_gap, edit_cost))})"
    gap_bounds = (
        "array(array(0, 0)) || anchors, anchors || array(array(size(x), size(y)))"
    )
    total_cost = _total(f"zip_with({gap_bounds}, (lo, hi) -> {gap_cost})")
    return _let_sql(
        "marks", f"sort_array({ngram_hashes})", _let_sql("anchors", anchors, total_cost)
    )


def _concat_words_sql(words: str) -> str:
    """Return SQL that joins words with a trailing space, so slices concatenate to the full text."""
    return f"concat_ws(' ', {words}, '')"


def _total(costs: str) -> str:
    return f"aggregate({costs}, 0L, (total, cost) -> total + cost)"


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body``, evaluating it only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
