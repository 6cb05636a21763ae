"""Render a conversation from each participant's perspective, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.rows import store
from ebbtide.operators.ordered import running_totals

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"

# Approximate number of characters the template markup adds to each turn.
_MARKUP_CHARS = 40


@dataclass(frozen=True)
class ChatTemplate:
    """Markers used to render a turn, defaulting to ChatML. A turn is rendered as ``opening``, role,
    ``name_prefix`` and name (if any), ``separator``, content, ``closing`` and ``gap``.
    """

    opening: str = "<|im_start|>"
    name_prefix: str = " name="
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"

    def escape(self, text: Column, *extra_markers: str) -> Column:
        """Escape markers by encoding their first character as an HTML entity, e.g. ``&#60;``."""
        for marker in filter(None, (self.opening, self.closing, *extra_markers)):
            text = F.replace(
                text, F.lit(marker), F.lit(f"&#{ord(marker[0])};{marker[1:]}")
            )
        return text


def rotate_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_chars: int | None = None,
) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows into one example per participant.

    ``role`` identifies the speaker, and every role except 'system' is a participant. In a
    participant's ``perspective``, their own turns have the role 'assistant' and other participants
    appear as named users. Returns ``conv_id``, ``perspective``, ``segment``, ``messages``, the
    rendered ``text`` and its ``loss_spans``: the code point ranges [``start``, ``stop``) covering
    the participant's own content and closing markers. Markers inside texts and names are escaped to
    prevent turn injection.

    By default, an example is an entire conversation with ``segment`` 0, so each conversation must
    fit in a single task. If that is not guaranteed, set ``segment_chars`` to split conversations
    longer than roughly that many characters at turn boundaries. Each later segment repeats the
    first system turn, and ``trainable`` is false for segments where the participant has no turns.

    Turns are ordered by number (nulls last), with ties broken by role and text hash. Duplicate rows
    count as one turn. Null text is treated as empty. A null role becomes a user named 'unknown',
    who gets no perspective. Rows with a null ``conv_id`` form a single conversation. Empty input
    and conversations without participants produce no rows. Other columns are ignored.
    """
    content = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.col("role").alias("speaker"),
            F.xxhash64(content).alias("content_hash"),
        ).alias("place"),
        content.alias("content"),
    )
    perspectives = (
        _explode_segment_perspectives(turns, segment_chars)
        if segment_chars
        else _explode_perspectives(turns)
    )
    examples = perspectives.select(
        "conversation.conv_id", "perspective", "segment", "turns"
    )
    return _apply_chat_template(
        examples.withColumn("messages", F.transform("turns", _build_message)), template
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set(F.struct("place", "content"))).alias("turns")


def _participants() -> Column:
    return F.array_distinct(
        F.filter("turns.place.speaker", lambda name: name != SYSTEM)
    )


def _explode_perspectives(turns: DataFrame) -> DataFrame:
    """Collect each conversation's ``turns`` and emit one row per ``perspective``."""
    conversations = turns.groupBy("conversation").agg(_collect_sorted_turns())
    perspective = F.explode(_participants()).alias("perspective")
    return conversations.select("*", F.expr("0L AS segment"), perspective)


def _explode_segment_perspectives(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Collect each segment's ``turns`` and emit one row per ``perspective`` in its conversation."""
    segments = _segment_long_conversations(turns, segment_chars)
    speakers = segments.select("conversation", "place.speaker").filter(
        F.col("speaker") != SYSTEM
    )
    participants = F.when(F.col("speaker").isNull(), _participants()).otherwise(
        F.array("speaker")
    )
    system_prompts = (
        turns.filter(F.col("place.speaker") == SYSTEM)
        .join(segments, ["conversation", "place"], "semi")
        .groupBy("conversation")
        .agg(F.min(F.struct("place", "content")).alias("prompt"))
    )
    return (
        turns.join(segments, ["conversation", "place"], "left")
        .groupBy("conversation", F.zeroifnull("segment").alias("segment"))
        .agg(_collect_sorted_turns())
        .join(store(system_prompts, "prompts"), "conversation", "left")
        .withColumn("continues", F.expr("prompt.place < turns[0].place"))
        .withColumn("turns", F.expr("IF(continues, array(prompt) || turns, turns)"))
        .join(store(speakers.distinct(), "casts"), "conversation", "left")
        .withColumn("perspective", F.explode(participants))
    )


def _segment_long_conversations(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Assign a ``segment`` to each turn of the conversations that exceed ``segment_chars``."""
    chars = (F.length("content") + _MARKUP_CHARS).alias("chars")
    turn_sizes = store(
        turns.select("conversation", "place", chars).distinct(), "turn-sizes"
    )
    totals = turn_sizes.groupBy("conversation").agg(F.sum("chars").alias("chars"))
    long_conversations = store(
        totals.filter(F.col("chars") > segment_chars), "long-conversations"
    )
    # Cap each turn's size at one segment so that segment numbers stay consecutive.
    capped_sizes = turn_sizes.join(
        long_conversations, "conversation", "left_semi"
    ).withColumn("chars", F.least("chars", F.lit(segment_chars)))
    segments = running_totals(
        capped_sizes, ["conversation"], ["place"], ["chars"]
    ).selectExpr(
        "conversation", "place", f"(cum_chars - chars) div {segment_chars} AS segment"
    )
    return store(segments, "segments")


def _build_message(turn: Column) -> Column:
    """Build a turn's (role, name, content) struct from the row's ``perspective``."""
    speaker = turn["place"]["speaker"]
    role = F.when(speaker == F.col("perspective"), ASSISTANT).when(
        speaker == SYSTEM, SYSTEM
    )
    name = F.when(role.isNull(), F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)))
    return F.struct(
        role.otherwise(USER).alias("role"),
        name.alias("name"),
        turn["content"].alias("content"),
    )


def _apply_chat_template(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_message(message: Column) -> Column:
        name = template.escape(message["name"], template.separator)
        speaker = F.concat_ws(template.name_prefix, message["role"], name)
        return F.struct(
            F.concat(F.lit(template.opening), speaker, F.lit(template.separator)).alias(
                "header"
            ),
            F.concat(
                template.escape(message["content"]), F.lit(template.closing)
            ).alias("body"),
            (message["role"] == ASSISTANT).alias("trained"),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["header"], turn["body"], F.lit(template.gap))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        stop = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        appended_spans = F.array_append(acc["spans"], span)
        spans = F.when(turn["trained"], appended_spans).otherwise(acc["spans"])
        return F.struct(
            (stop + len(template.gap)).alias("length"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    output_columns = {
        "text": F.concat_ws("", F.transform("turns", render_turn)),
        "loss_spans": F.aggregate("turns", initial_state, accumulate_spans)["spans"],
        "trainable": F.array_contains("turns.trained", True),
    }
    formatted = examples.withColumn("turns", F.transform("messages", format_message))
    return formatted.withColumns(output_columns).drop("turns")
