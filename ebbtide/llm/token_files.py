"""Write and read a corpus as a single ordered stream of Simple-8b encoded token ids.

The stream is stored in *chunks* of whole documents. Each chunk is one record in an uncompressed
Parquet file, holding the encoded words as little-endian bytes alongside their index. This way,
Spark's commit protocol protects the write against executor loss on any file system, and the
index can be read without loading the ids.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm import simple8b
from ebbtide.llm.arrays import RaggedArray, lengths_to_offsets, iter_text_slices
from ebbtide.llm.tokenizing import TextEncoder

CHUNK_TEXT_BYTES = 4 << 20

# ``part`` is the partition id, in stream order; ``offset`` is the token offset in that partition.
CHUNK_SCHEMA = """part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>,
    escape long, words binary, escaped binary, word_offsets array<long>,
    escape_offsets array<long>"""

# Records are megabytes each, so check the page size after every record and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str | Path, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not already exist. ``tokenizer_file`` is a ``tokenizers`` JSON file and is only
    read on the driver. A null text is treated as empty and produces just the end id. Null ids sort
    first, ties on id are broken by text hash, and duplicate rows are all written. Other columns
    are ignored. Empty input produces a directory with no chunks. Long texts are never split or
    truncated; the chunk grows to fit.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        offset = 0
        for batch in batches:
            partition_id = batch["part"][:1]
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], CHUNK_TEXT_BYTES):
                ids = tokenizer_broadcast.value["encoder"].encode(texts)
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                ids = RaggedArray(terminated_ids, lengths_to_offsets(ids.lengths + 1))
                yield _encode_chunk(partition_id, offset, doc_ids[: len(texts)], ids)
                offset = offset + len(ids.values)
                doc_ids = doc_ids[len(texts) :]

    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(encode_partition, CHUNK_SCHEMA)
        .write.options(**_WRITE_OPTIONS)
        .parquet(path)
    )
    tokenizer_broadcast.unpersist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the stream. ``ids`` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, and a shuffle has at most 2^24 partitions.
    partition_offsets = (
        chunks.groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select(
            "part",
            F.zeroifnull(F.sum("n_ids").over(preceding_window)).alias("part_start"),
        )
    )
    chunks_with_offsets = chunks.join(F.broadcast(partition_offsets), "part")
    return chunks_with_offsets.mapInArrow(
        _decode_chunks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_chunk(
    partition_id: pa.Array, offset: int, doc_ids: pa.Array, ids: RaggedArray
) -> pa.RecordBatch:
    packed = simple8b.encode(ids.values)
    return pa.record_batch(
        {
            "part": partition_id,
            "offset": [offset],
            "n_ids": [len(ids.values)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "lengths": [ids.lengths],
            "escape": [packed.escape],
            "words": [packed.words.astype("<u8").tobytes()],
            "escaped": [packed.escaped.astype("<u4").tobytes()],
            "word_offsets": [packed.word_offsets],
            "escape_offsets": [packed.escape_offsets],
        }
    )


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (chunk,) = batch.slice(row_index, 1).to_pylist()
            ids = simple8b.PackedIds(
                chunk["escape"],
                np.frombuffer(chunk["words"], "<u8"),
                np.frombuffer(chunk["escaped"], "<u4"),
                np.array(chunk["word_offsets"]),
                np.array(chunk["escape_offsets"]),
            ).decode()
            offsets = lengths_to_offsets(np.array(chunk["lengths"]))
            if len(ids) != offsets[-1]:
                raise ValueError(
                    f"a chunk holds {len(ids)} ids but its index says {offsets[-1]}"
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": chunk["part_start"] + chunk["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        token_ids.tobytes()
                        for token_ids in np.split(ids.astype("<u4"), offsets[1:-1])
                    ],
                }
            )
