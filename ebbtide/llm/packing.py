"""Pack examples into training sequences using vector bin packing.

A sequence is a bin with a capacity for tokens, segments and loss tokens, and each piece of an
example has a demand in all three dimensions. The open bin is filled greedily: of the pieces that
fit, it takes the one whose demands have the largest dot product with its remaining capacity, with
each dimension weighted by scarcity (Panigrahy, Talwar, Uyeda and Wieder, 2011). A bin that is low
on one resource is therefore completed with pieces that use up the others.

Each task tokenizes and packs its own partition, one bounded pool at a time. There is no shuffle,
so neither a hot source nor heavy duplication adds skew beyond that of the input partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched, chain, count, pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbtide.llm.arrays import iter_text_slices
from ebbtide.llm.tokenizing import TextEncoder, broadcast_encoder

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "n_loss",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
)

_SEQUENCE_SCHEMA = pa.schema(
    {
        "ids": pa.binary(),
        "loss_mask": pa.list_(pa.bool_()),
        **dict.fromkeys(("segment_lengths", "doc_ids", "starts"), pa.list_(pa.int64())),
    }
)

_ENCODE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens in one sequence."""

    tokens: int
    segments: int
    loss_tokens: int

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1, got {self}")


class Piece(NamedTuple):
    """A slice of an example's ``ids`` from ``start``; the last ``n_loss`` are loss tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    n_loss: int

    @property
    def demands(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.n_loss

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Self, Self]:
        """Split into the longest prefix within both limits and the remainder."""
        prompt = len(self.ids) - self.n_loss
        length = min(max_tokens, prompt + max_loss_tokens, len(self.ids))
        head = self._replace(ids=self.ids[:length], n_loss=max(length - prompt, 0))
        tail_fields = {
            "start": self.start + length,
            "n_loss": self.n_loss - head.n_loss,
        }
        return head, self._replace(ids=self.ids[length:], **tail_fields)


class MaskedPiece(NamedTuple):
    """A slice of an example's ``ids`` from ``start``; ``mask`` marks the loss tokens."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    mask: np.ndarray

    @property
    def n_loss(self) -> int:
        return np.count_nonzero(self.mask)

    @property
    def demands(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.n_loss

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Self, Self]:
        """Split into the longest prefix within both limits and the remainder."""
        length = int(
            self.mask[:max_tokens].cumsum().searchsorted(max_loss_tokens, side="right")
        )
        head = self._replace(ids=self.ids[:length], mask=self.mask[:length])
        tail = self._replace(ids=self.ids[length:], mask=self.mask[length:])
        return head, tail._replace(start=self.start + length)


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    limits: SequenceLimits,
    prompt: str | None = None,
    max_padding: int | None = 8,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize each example and pack its pieces into sequences that satisfy all ``limits``.

    An example consists of the token ids of its ``prompt`` column, if given, then those of its
    ``text``, then ``eos_id``. All but the prompt tokens count towards the loss. An example that
    exceeds a limit on its own is split. A piece is also split to fill a sequence that would
    otherwise have more than ``max_padding`` unused tokens; with None, an example that fits in a
    sequence is never split.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the example's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian unsigned 32-bit integers, of which the last ``n_loss`` are loss tokens. Sequence
    ids are unique but not consecutive. Sequences combine the pieces of up to ``pool_size`` adjacent
    rows, so pass a materialized table for deterministic results, and shuffle it beforehand if
    sources should be mixed.

    A null text or prompt is treated as empty, so every example has at least its EOS token. A very
    long text is split into many pieces. Ties go to the earlier piece. Duplicate rows are all
    packed, and null or duplicate ids are passed through. Other columns are ignored. An empty input
    returns no rows.
    """
    encoder = broadcast_encoder(examples.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequence_ids = count(first_batch["part"][0].as_py() << 32)
        encoded = _encode_examples(
            chain([first_batch], batches), encoder(), eos_id, has_prompts=bool(prompt)
        )
        for pool in batched(_split_to_limits(encoded, limits), pool_size):
            yield _to_record_batch(
                fill_sequences(pool, limits, max_padding), sequence_ids
            )

    inputs = examples.select(
        F.spark_partition_id().alias("part"),
        F.col("doc_id").cast("long"),
        "text",
        (F.col(prompt) if prompt else F.lit("")).alias("prompt"),
    )
    numeric_fields = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    return inputs.mapInArrow(pack_partition, f"{numeric_fields}, ids binary")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Aggregate the output of ``pack_examples`` into one training row per ``sequence_id``.

    Each row has the ``ids`` padded to ``sequence_length``, the ``segment_lengths`` whose boundaries
    attention must not cross, and a per-token ``loss_mask``. The segment limit bounds group size.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "n_loss", "ids"))
    )
    padding = (sequence_length - F.sum("length")).cast("int")
    pad_bytes = F.lit(pad_id.to_bytes(4, "little"))
    mask_sql = "array_repeat(false, int(p.length - p.n_loss)) || array_repeat(true, int(p.n_loss))"
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), padding.alias("padding"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, 4 * sequence_length, pad_bytes).alias("ids"),
            F.col("pieces.length").alias("segment_lengths"),
            F.expr(
                f"flatten(transform(pieces, p -> {mask_sql})) || array_repeat(false, padding)"
            ),
        )
        .toDF("sequence_id", "ids", "segment_lengths", "loss_mask")
    )


def pack_dialogues(
    dialogues: DataFrame,
    tokenizer_file: str | Path,
    pad_id: int,
    limits: SequenceLimits,
    max_padding: int | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack examples with any number of loss spans, such as multi-turn dialogues.

    Each has a ``doc_id``, a ``text`` and ``loss_spans``, code point ranges [``start``, ``stop``) as
    produced by ``chat.rotate_perspectives``. Text inside and outside the spans is tokenized
    separately, so no token crosses a boundary. Splitting and pooling work as in ``pack_examples``,
    but by default an example that fits in a sequence is not split, which keeps responses with
    their prompts.

    Returns one row per sequence, without a shuffle: ``ids``, ``loss_mask`` and ``segment_lengths``
    as in ``assemble_sequences``, plus the ``doc_ids`` and ``starts`` of its pieces.

    A null or empty text is dropped, and a very long one is split across many sequences. Spans may
    overlap, be unordered or extend beyond the text; null spans and spans with a null bound are
    ignored. Duplicate rows are all packed, and null or duplicate ids are passed through. Other
    columns are ignored. An empty input returns no rows.
    """
    encoder = broadcast_encoder(dialogues.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in batched(
            _split_to_limits(_encode_dialogues(batches, encoder()), limits), pool_size
        ):
            sequences = fill_sequences(pool, limits, max_padding)
            rows = [
                _build_padded_sequence(pieces, limits.tokens, pad_id)
                for pieces in sequences
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    inputs = dialogues.select(F.col("doc_id").cast("long"), "text", "loss_spans")
    return inputs.where("text != ''").mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def fill_sequences[Part: (Piece, MaskedPiece)](
    pool: Sequence[Part], limits: SequenceLimits, max_padding: int | None
) -> Iterator[list[Part]]:
    """Greedily pack pieces, one sequence at a time. Each piece must fit in an empty sequence."""
    pending = list(pool)
    capacity = np.array(astuple(limits), float)
    demands = np.array([piece.demands for piece in pool], float).T.copy()
    # Normalise demand and remaining space by capacity, and weight by the pool's mean demand.
    weights = demands.mean(axis=1) / capacity**3
    n_pending = len(pool)
    while n_pending:
        remaining, sequence = capacity.copy(), []
        while n_pending and remaining[0] and remaining[1]:
            scores = (weights * remaining) @ demands
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                piece, demands[:, best], n_pending = pending[best], 0, n_pending - 1
            elif (
                max_padding is not None and remaining[0] > max_padding and remaining[2]
            ):
                best = scores.argmax()
                piece, pending[best] = pending[best].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best] = pending[best].demands
            else:
                break
            sequence.append(piece)
            remaining -= piece.demands
        yield sequence


def _encode_examples(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    has_prompts: bool,
) -> Iterator[Piece]:
    """Tokenize each example into a single piece."""
    tokenize = partial(_iter_token_ids, encoder)
    eos = np.array([eos_id], np.uint32)
    for batch in batches:
        prompts = tokenize(batch["prompt"]) if has_prompts else [eos[:0]] * len(batch)
        rows = zip(
            batch["doc_id"].to_pylist(), prompts, tokenize(batch["text"]), strict=True
        )
        for doc_id, prompt_ids, text_ids in rows:
            ids = np.concatenate([prompt_ids, text_ids, eos], dtype="<u4")
            yield Piece(doc_id, len(ids), 0, ids, len(text_ids) + 1)


def _encode_dialogues(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[MaskedPiece]:
    """Tokenize each dialogue into a single piece."""
    for batch in batches:
        dialogues = list(
            map(
                _split_at_loss_spans,
                *(batch[c].to_pylist() for c in ("text", "loss_spans")),
            )
        )
        encoded = _iter_token_ids(
            encoder, pa.array([text for texts, _ in dialogues for text in texts])
        )
        for doc_id, (_, loss_flags) in zip(
            batch["doc_id"].to_pylist(), dialogues, strict=True
        ):
            parts = [next(encoded) for _ in loss_flags]
            mask = np.repeat(loss_flags, list(map(len, parts)))
            if len(mask):
                yield MaskedPiece(doc_id, 0, np.concatenate(parts, dtype="<u4"), mask)


def _split_at_loss_spans(
    text: str, spans: list[dict | None] | None
) -> tuple[list[str], np.ndarray]:
    """Split a text wherever its loss mask changes, returning the parts and a loss flag for each."""
    char_mask = np.zeros(len(text), bool)
    for span in filter(None, spans or ()):
        if None not in (span["start"], span["stop"]):
            char_mask[max(span["start"], 0) : max(span["stop"], 0)] = True
    starts = [0, *(np.flatnonzero(np.diff(char_mask)) + 1).tolist()]
    return [
        text[start:stop] for start, stop in pairwise([*starts, len(text)])
    ], char_mask[starts]


def _iter_token_ids(encoder: TextEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    for encoded in map(encoder.encode, iter_text_slices(texts, _ENCODE_BATCH_BYTES)):
        yield from np.split(encoded.values, encoded.offsets[1:-1])


def _build_padded_sequence(
    pieces: Sequence[MaskedPiece], sequence_length: int, pad_id: int
) -> dict:
    doc_ids, starts, ids, masks = zip(*pieces, strict=True)
    lengths = list(map(len, ids))
    padding = np.full(sequence_length - sum(lengths), pad_id, "<u4")
    mask = np.concatenate([*masks, np.zeros(len(padding), bool)])
    values = np.concatenate([*ids, padding]).tobytes(), mask, lengths, doc_ids, starts
    return dict(zip(_SEQUENCE_SCHEMA.names, values, strict=True))


def _split_to_limits[Part: (Piece, MaskedPiece)](
    examples: Iterable[Part], limits: SequenceLimits
) -> Iterator[Part]:
    for tail in examples:
        while len(tail.ids) > limits.tokens or tail.n_loss > limits.loss_tokens:
            head, tail = tail.cut(limits.tokens, limits.loss_tokens)
            yield head
        yield tail


def _to_record_batch(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for doc_id, doc_tokens, start, ids, n_loss in pieces:
            metadata = (
                doc_id,
                start,
                len(ids),
                n_loss,
                doc_tokens,
                sequence_id,
                offset,
            )
            rows.append((*metadata, ids.tobytes()))
            offset += len(ids)
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECE_SCHEMA)
