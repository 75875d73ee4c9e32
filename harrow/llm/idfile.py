"""Token-id files, compressed by a grammar and readable from any place.

Documents are sorted by key into shards, one per task, and each shard is written as
blocks of whole documents. Within a block, pairs of ids that occur often are replaced by
new symbols, again and again (Re-Pair); no pair reaches over a document's end. A block
holds the rules, where each document's symbols begin, and the remaining symbols. How many
ids a symbol stands for follows from the rules, so a reader can step over symbols and
expand only those it wants.

A block is a row of a Parquet file: ``shard``, ``block``, ``keys``, ``n_tokens`` per
document, ``n_symbols`` per document, ``base`` (rules are the symbols from there on),
``rounds`` (rules made in each round; a rule uses symbols of earlier rounds only),
``rules`` (two symbols each) and ``symbols``; the last two are little-endian unsigned
16-bit integers, or 32-bit ones where ``wide``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrow.llm.tokens import encoder, vocabulary
from harrow.session import scratch
from harrow.sources.files import read_table

#: Ids that a block gathers before it is closed; a longer document has a block of its own.
BLOCK = 1_000_000
#: Rounds of replacement, rules made in each at most, and how often a pair must occur to be worth a rule.
ROUNDS, RULES, OFTEN = 6, 2500, 12

PLACES = (
    "shard int, block int, n_tokens array<int>, n_symbols array<int>, base int, rounds array<int>, "
    "wide boolean, rules binary, symbols binary"
)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int], int]:
    """(symbols, rules, rounds, base) of ``ids``; ``ends`` marks the last id of each document.

    The marks are symbols' own in the result as well: the number of symbols that end a
    document stays the same, as an end is never the left part of a pair.
    """
    base = int(ids.max(initial=0)) + 1
    symbols, last = ids.astype(np.int64), ends.copy()
    rules, rounds = [np.empty((0, 2), np.int64)], []
    for _ in range(ROUNDS):
        top = base + sum(rounds)
        left, right = symbols[:-1], symbols[1:]
        slots = ((left * 40_503 + right) & 0xFFFFF).astype(np.int32)
        busy = (np.bincount(slots, minlength=1 << 20) >= OFTEN)[slots] & ~last[:-1]
        at = np.flatnonzero(busy)
        where, pairs = pd.factorize(left[at] << 32 | right[at])
        counts = np.bincount(where, minlength=pairs.size)
        chosen = np.flatnonzero(counts >= OFTEN)
        chosen = chosen[np.lexsort((pairs[chosen], -counts[chosen]))][:RULES]
        if not chosen.size:
            break
        number = np.full(pairs.size, -1)
        number[chosen] = top + np.arange(chosen.size)
        new = number[where]
        at, new = at[new >= 0], new[new >= 0]
        # Of pairs that overlap in a row, every other one is replaced.
        begins = np.diff(at, prepend=-2) != 1
        run = np.maximum.accumulate(np.where(begins, np.arange(at.size), 0))
        free = (np.arange(at.size) - run) % 2 == 0
        at, new = at[free], new[free]
        symbols[at], last[at] = new, last[at + 1]
        stays = np.ones(symbols.size, bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
        rules.append(np.stack([pairs[chosen] >> 32, pairs[chosen] & 0xFFFFFFFF], 1))
        rounds.append(int(chosen.size))
    return symbols, np.concatenate(rules), rounds, base


class Grammar:
    """What each symbol of a block stands for."""

    def __init__(self, base: int, rounds: list[int], rules: np.ndarray):
        self.table = np.arange(base, dtype=np.uint32)
        self.start, self.length = np.arange(base), np.ones(base, np.int64)
        done = 0
        for n in rounds:
            pairs = rules[done : done + n]
            ids, length = self.expand(pairs.ravel()), self.length[pairs].sum(1)
            self.start = np.append(self.start, self.table.size + np.cumsum(length) - length)
            self.length, self.table = np.append(self.length, length), np.append(self.table, ids)
            done += n

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of ``symbols`` in order."""
        length = self.length[symbols]
        shift = self.start[symbols] - (np.cumsum(length) - length)
        return self.table[np.repeat(shift, length) + np.arange(length.sum())]

    def part(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` of what ``symbols`` stand for; only symbols that overlap them are expanded."""
        ends = np.cumsum(self.length[symbols])
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[first - 1]) if first else 0
        return self.expand(symbols[first:last])[start - before : stop - before]


def write_ids(docs: DataFrame, vocabulary: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = 1) -> None:
    """Write the ids of ``docs``, each document closed by ``end_id``, in ascending order of ``key`` to the new folder ``path``.

    NULL or empty texts hold the end id only; NULL keys come first; documents with the same
    key stand side by side; no documents give a folder without blocks.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("keys", T.ArrayType(kind)), *T._parse_datatype_string(PLACES).fields])
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(vocabulary).encode, TaskContext.get().partitionId()
        keys, ids, size, block = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            lengths = np.array([len(x) // 4 for x in ids])
            ends = np.zeros(lengths.sum(), bool)
            ends[np.cumsum(lengths) - 1] = True
            symbols, rules, rounds, base = compress(np.frombuffer(b"".join(ids), "<u4"), ends)
            grammar = Grammar(base, rounds, rules)
            n_symbols = np.diff(np.searchsorted(np.cumsum(grammar.length[symbols]), np.cumsum(lengths)) + 1, prepend=0)
            wide = base + len(rules) > 1 << 16
            form = "<u4" if wide else "<u2"
            row = (keys, shard, block, lengths, n_symbols, base, rounds, wide, rules.astype(form).tobytes(), symbols.astype(form).tobytes())
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names=schema.names)

        for batch in batches:
            many = pa.list_(pa.int32())
            kinds = [pa.list_(batch.schema.field(0).type), pa.int32(), pa.int32(), many, many, pa.int32(), many, pa.bool_(), pa.binary(), pa.binary()]
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                for name, tokens in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    keys.append(name)
                    ids.append(tokens + end)
                    size += len(tokens) // 4 + 1
                    if size >= BLOCK:
                        yield closed()
                        keys, ids, size, block = [], [], 0, block + 1
        if keys:
            yield closed()

    ordered = docs.select(key, F.col(text).cast("string")).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)


def read_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the files at ``path``: key, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per shard, that is per task of the writer, meets in the unpartitioned window.
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", before(Window.orderBy("shard")).alias("_shard"))
    starts = sizes.withColumn("_block", before(Window.partitionBy("shard").orderBy("block"))).join(shards, "shard")
    placed = blocks.join(starts.select("shard", "block", (F.col("_shard") + F.col("_block")).alias("_start")), ["shard", "block"])
    kind = blocks.schema["keys"].dataType.elementType
    schema = T.StructType([T.StructField(key, kind), *T._parse_datatype_string("start bigint, n_tokens bigint, ids binary").fields])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                form = "<u4" if row["wide"].as_py() else "<u2"
                whole = lambda name: np.frombuffer(row[name].as_py(), form).astype(np.int64)
                grammar = Grammar(row["base"].as_py(), row["rounds"].as_py(), whole("rules").reshape(-1, 2))
                ids = grammar.expand(whole("symbols")).astype("<u4").tobytes()
                n = np.array(row["n_tokens"].as_py(), np.int64)
                stop = np.cumsum(n)
                texts = [ids[4 * a : 4 * b] for a, b in zip((stop - n).tolist(), stop.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(row["_start"].as_py() + stop - n), pa.array(n), pa.array(texts, pa.binary())],
                    names=schema.names,
                )

    return placed.mapInArrow(documents, schema)


def read_part(spark: SparkSession, path: str, doc: object, start: int, stop: int) -> list[int]:
    """The ids from ``start`` to ``stop`` of the first document with key ``doc``, expanding no others."""
    block = spark.read.parquet(path).where(F.array_contains("keys", F.lit(doc))).orderBy("shard", "block").limit(1).collect()
    if not block:
        raise KeyError(doc)
    row, form = block[0], "<u4" if block[0].wide else "<u2"
    whole = lambda data: np.frombuffer(data, form).astype(np.int64)
    i = row["keys"].index(doc)
    first = sum(row.n_symbols[:i])
    symbols = whole(row.symbols)[first : first + row.n_symbols[i]]
    return Grammar(row.base, row.rounds, whole(row.rules).reshape(-1, 2)).part(symbols, start, min(stop, row.n_tokens[i])).tolist()


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to a new id file, read it back, and give each document's place and checksum."""
    path = scratch(spark, "token-ids")
    write_ids(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
