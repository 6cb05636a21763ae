"""Tokenization with the ``tokenizers`` library, cached per word when the result is identical."""

import codecs
import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ebbtide.llm.arrays import RaggedArray, lengths_to_offsets, to_utf8_bytes

CACHE_BYTES = 80 << 20
_PIECES_PER_CALL = 256

# UTF-8 lead bytes of whitespace characters, plus the other control characters.
_SPACE_LEADS = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Common trailing punctuation that is split from the preceding word.
_TRAILING = b'.,;:!?")#$%&*'

# A piece matching this pattern is a single pre-token, so it can be passed directly to the model.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-to-Unicode mapping of byte-level models: visible characters map to themselves, and the rest
# to code points from 256 up.
_HIDDEN = [
    code for code in range(256) if not chr(code).isprintable() or code == ord(" ")
]
_BYTE_SYMBOLS = "".join(
    chr(256 + _HIDDEN.index(c) if c in _HIDDEN else c) for c in range(256)
)


class TextEncoder:
    """Caching encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of a word, so texts can be split there
    and the pieces encoded independently. Most pieces recur, so their ids are cached, up to roughly
    ``CACHE_BYTES``. With any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_leads = b"".join(
            token.content.encode()[:1] for token in added_tokens
        )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word:
            return self._encode_each(texts, 1)
        text_bytes = to_utf8_bytes(texts)
        boundaries = _find_word_boundaries(text_bytes, self._added_leads)
        buffers = pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(
            text_bytes.values
        )
        pieces = pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _look_up(self, pieces: pa.Array) -> RaggedArray:
        """Return the token ids of distinct ``pieces``, encoding and caching any cache misses."""
        if (
            self._pieces.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > CACHE_BYTES
        ):
            self._forget()
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(pc.match_substring_regex(pieces.take(misses), _LATIN_WORD))
        insert_order = np.concatenate([misses[is_word], misses[~is_word]])
        cache_indices[insert_order] = len(self._pieces) + np.arange(len(misses))
        words = pieces.take(misses[is_word])
        non_words = pieces.take(misses[~is_word])
        new_ids = self._encode_words(words), self._encode_each(
            non_words, _PIECES_PER_CALL
        )
        self._pieces = pa.concat_arrays([self._pieces, words, non_words])
        self._ids = _concatenate([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.cast(pa.binary()).to_pylist():
            symbols, _ = codecs.charmap_decode(word, "strict", _BYTE_SYMBOLS)
            ids += [token.id for token in tokenize(symbols)]
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, np.uint32), np.array(offsets))

    def _encode_each(self, texts: pa.Array, batch_size: int) -> RaggedArray:
        parts = []
        for start in range(0, max(len(texts), 1), batch_size):
            batch = texts[start : start + batch_size].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                RaggedArray.from_lists(
                    [encoding.ids for encoding in encodings], np.uint32
                )
            )
        return _concatenate(parts)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), RaggedArray.from_lists(
            [], np.uint32
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return a getter for the current worker's encoder.

    The file is only read on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> TextEncoder:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        return tokenizer_broadcast.value["encoder"]

    return get_encoder


def _concatenate(parts: list[RaggedArray]) -> RaggedArray:
    lengths = np.concatenate([part.lengths for part in parts])
    return RaggedArray(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _splits_at_words(definition: dict) -> bool:
    """Check that the tokenizer starts a new token at every ``_find_word_boundaries`` offset."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    delimiters = {*_TRAILING, *b" \n"}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(
            token["content"].isalpha() for token in definition.get("added_tokens", [])
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or delimiters.intersection(token["content"].encode())
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(texts: RaggedArray, added_lead_bytes: bytes) -> np.ndarray:
    """Return the byte offsets where texts can safely be split, including the text boundaries.

    When followed by a visible character in the same text, a space starts that character's piece
    and a line feed forms its own piece, regardless of what precedes it. Trailing punctuation after
    a letter also starts a piece. Whitespace before an added token must not be split, so the lead
    bytes of added tokens do not count as visible.
    """

    def byte_mask(byte_values: bytes) -> np.ndarray:
        lookup_table = bytes(code in byte_values for code in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    data = texts.values
    is_visible = ~byte_mask(_SPACE_LEADS + added_lead_bytes)
    is_visible[texts.offsets[:-1][texts.lengths > 0]] = False
    next_is_visible = is_visible[1:]
    line_feeds = (data[:-1] == ord("\n")) & next_is_visible
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & next_is_visible | line_feeds
    is_boundary[1:-1] |= (
        line_feeds
        | byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(_TRAILING)[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
