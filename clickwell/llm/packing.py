"""Packing documents into training sequences without padding.

A document's ids are cut into pieces whose lengths are powers of two: as many
full sequences as fit, then the binary digits of what is left, longest first.
Each piece is a sequence by itself, so no sequence crosses documents and none is
padded.  Sequences of one length lie together in buckets, from which training batches are drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.llm.word_tokens import word_tokenizer

MAX_LENGTH = 2048
#: Buckets for each length, so that a common length is spread over many tasks.
BUCKETS = 256
#: Pieces in one Arrow batch.
BATCH = 20_000
FIELDS = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]


def piece_lengths(tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two, none above ``max_length``, that add up to ``tokens``."""
    full, rest = divmod(tokens, max_length)
    return [max_length] * full + [1 << bit for bit in range(max_length.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    max_length: int = MAX_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: where it starts in its document, its length and its sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers
    (left out if ``with_ids`` is false) and ``ids_crc32`` their checksum.  Every
    document ends with ``end_id``, so a NULL or empty text is a piece of one id.
    Repeated rows are packed once each.  Other columns are not carried along.
    The rows come in buckets of equal lengths, and the ids of a bucket's sequences follow each other.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    fields = FIELDS if with_ids else FIELDS[:-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        names, rows = ["key", *(n for n, _ in fields)], []
        for batch in batches:
            types = [batch.schema.field(0).type, *(t for _, t in fields)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(np.frombuffer(tokenizer.encode(text.as_py()), dtype="<u2"), end_id).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), max_length):
                    data = ids[start : start + length]
                    rows.append((key, start, length, zlib.crc32(data), len(ids), *(data.tobytes(),) * with_ids))
                    start += length
                    if len(rows) == BATCH:
                        yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)
                        rows = []
            if rows:
                yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []

    source = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    pieces = source.mapInArrow(pack, schema)
    bucket = F.pmod(F.xxhash64("key", "start"), F.lit(BUCKETS))
    bucketed = pieces.repartition(F.col("length"), bucket).sortWithinPartitions("length", bucket, "key", "start")
    return bucketed.select(
        F.col("key").alias(id_column),
        "start", "length", "ids_crc32", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        *["ids"] * with_ids,
    )
