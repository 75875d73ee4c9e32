"""Best-fit packing of documents into fixed-length training sequences.

Every task tokenises its documents and fills sequences from a pool of their pieces by
minimum bin slack: the longest piece left opens a sequence, and a subset-sum over the
other lengths, held as the bits of one integer, finds the fullest combination that still
fits. Nothing is shuffled; a task leaves a sequence or two that are not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrow.llm.tokens import encoder, vocabulary
from harrow.sources.files import read_table

#: Tokens that a task gathers before it fills sequences, and below which it waits for more.
POOL = 4_000_000


class Pool:
    """Pieces waiting for a place, by length."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens, self.by_length = capacity, 0, {}

    def add(self, length: int, piece: tuple) -> None:
        self.by_length.setdefault(length, []).append(piece)
        self.tokens += length

    def take(self, length: int) -> tuple:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            del self.by_length[length]
        self.tokens -= length
        return piece

    def fill(self, longest_first: list[int]) -> list[tuple[int, tuple]]:
        """The pieces of the fullest sequence around the longest piece left."""
        first = next(n for n in longest_first if n in self.by_length)
        chosen = [(first, self.take(first))]
        chosen += [(n, self.take(n)) for n in fullest(self.capacity - first, longest_first, self.by_length)]
        return chosen


def fullest(room: int, lengths: list[int], pieces: dict[int, list]) -> list[int]:
    """Lengths, each used at most as often as there are pieces, whose sum is as near to ``room`` as can be.

    Bit s of ``sums`` says that some combination of the lengths seen so far has sum s.
    """
    sums, full, steps = 1, 1 << room, []
    mask = 2 * full - 1
    for n in lengths:
        if sums & full:
            break
        for _ in range(min(room // n, len(pieces.get(n, ())))):
            more = sums | (sums << n) & mask
            if more == sums:
                break
            steps.append((n, sums))
            sums = more
            if sums & full:
                break
    at, used = sums.bit_length() - 1, []
    for n, before in reversed(steps):
        if not before >> at & 1:
            used.append(n)
            at -= n
    return used


def pack(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place the tokens of ``docs`` in sequences of at most ``capacity`` tokens.

    A document is its ids and then ``end_id``. Only one longer than ``capacity`` is cut;
    its first piece takes the rest, all others are full. One row per piece: the key,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (its place there, from
    0 without gaps). NULL or empty texts hold the end id only; rows with a NULL or
    repeated key are packed like any other; no rows give no sequences.
    """
    kind = docs.schema[key].dataType
    places = "piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    schema = T.StructType([T.StructField(key, kind), *T._parse_datatype_string(places).fields])
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pool, arrow = encoder(vocabulary).encode, Pool(capacity), None
        sequence = TaskContext.get().partitionId() << 33

        def emptied(down_to: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows, order = [], sorted(pool.by_length, reverse=True)
            while pool.tokens > down_to:
                offset = 0
                for length, (doc, piece, start, ids) in pool.fill(order):
                    rows.append((doc, piece, start, length, ids, sequence, offset))
                    offset += length
                sequence += 1
                if len(rows) >= 5000 or pool.tokens <= down_to:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names=schema.names)
                    rows, order = [], [n for n in order if n in pool.by_length]

        for batch in batches:
            arrow = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    n, start = len(ids) // 4, 0
                    stop = n % capacity or capacity
                    for piece in range(-(-n // capacity)):
                        pool.add(stop - start, (doc, piece, start, ids[4 * start : 4 * stop]))
                        start, stop = stop, stop + capacity
                if pool.tokens > POOL:
                    yield from emptied(POOL // 2)
        yield from emptied(0)

    return docs.select(key, F.col(text).cast("string")).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048, with a checksum of each piece."""
    pieces = pack(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
