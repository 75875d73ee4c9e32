"""Bloom filters built and probed with DataFrame expressions.

A filter is a table of blocks ``(block, words)``. One hash of a key names its block, and
others pick one bit in each of the block's ``k`` 64-bit words. All bits of a key thus lie
in one row. Building is one ``groupBy(block)`` with ``bit_or``, which every task combines
before the shuffle, so merging filters is the same operation as building one. Probing is
one equi-join on the block number and a test of its bits. Spark broadcasts the filter
while it is small and sort-merges it beyond that, so a filter may have any size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BITS = 64
#: Places within a word take six bits of a hash; one 64-bit hash gives ten of them.
PLACES_PER_HASH = 10
MAX_WORDS = 16


@dataclass(frozen=True)
class BloomFilter:
    """A filter table ``(block, words)`` with its size ``m`` in bits and its ``k`` bits per key; blocks without keys are left out."""

    blocks: DataFrame
    m: int
    k: int


def false_positive_rate(keys_per_block: float, k: int) -> float:
    """Share of foreign keys that pass, with keys spread at random over blocks of ``k`` words.

    A bit is clear with probability (63/64)^j in a block of j keys; j is Poisson distributed,
    which gives each term of the k-th power in closed form.
    """
    clear = 1 - 1 / WORD_BITS
    return sum((-1) ** r * math.comb(k, r) * math.exp(-keys_per_block * (1 - clear**r)) for r in range(k + 1))


def bloom_size(n_keys: int, fpp: float = 0.01) -> tuple[int, int]:
    """The fewest bits ``m``, and ``k``, with which ``n_keys`` keys let at most ``fpp`` of all others pass."""
    sizes = []
    for k in range(1, MAX_WORDS + 1):
        low, high = 0.0, float(WORD_BITS * MAX_WORDS)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if false_positive_rate(middle, k) <= fpp else (low, middle)
        if low > 1e-6:
            sizes.append((math.ceil(max(n_keys, 1) / low) * WORD_BITS * k, k))
    if not sizes:
        raise ValueError(f"no filter has a false-positive rate of {fpp}")
    return min(sizes)


def _keys(df: DataFrame, keys: Sequence[str], types: Sequence[str] | None) -> list[Column]:
    return [df[c] if t is None else df[c].cast(t) for c, t in zip(keys, types or [None] * len(keys), strict=True)]


def _block(keys: Sequence[Column], m: int, k: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(-1), *keys), F.lit(m // (WORD_BITS * k)))


def _bits(keys: Sequence[Column], k: int) -> list[Column]:
    """Per word of its block, a number with the key's one bit set."""
    place = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(i // PLACES_PER_HASH), *keys), 6 * (i % PLACES_PER_HASH)).bitwiseAND(63)
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), place(i).cast("int")) for i in range(k)]


def bloom_build(df: DataFrame, keys: Sequence[str], m: int, k: int, types: Sequence[str] | None = None) -> BloomFilter:
    """Filter over the key columns of ``df``; a key with a NULL is not added.

    ``m`` is rounded up to whole blocks of ``64 * k`` bits. ``types`` are cast to before
    hashing, where the probed columns have other types.
    """
    m = math.ceil(m / (WORD_BITS * k)) * WORD_BITS * k
    cols = _keys(df, keys, types)
    present = df.where(reduce(and_, (c.isNotNull() for c in cols)))
    bits = [b.alias(f"w{i}") for i, b in enumerate(_bits(cols, k))]
    return BloomFilter(_or_words(present.select(_block(cols, m, k).alias("block"), *bits), k), m, k)


def _or_words(rows: DataFrame, k: int) -> DataFrame:
    words = rows.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(k)))
    return words.select("block", F.array(*(f"w{i}" for i in range(k))).alias("words"))


def bloom_merge(a: BloomFilter, b: BloomFilter) -> BloomFilter:
    """OR of two filters of the same size."""
    if (a.m, a.k) != (b.m, b.k):
        raise ValueError("filters of different sizes cannot be merged")
    both = a.blocks.unionByName(b.blocks)
    return BloomFilter(_or_words(both.select("block", *(F.get("words", i).alias(f"w{i}") for i in range(a.k))), a.k), a.m, a.k)


def bloom_save(bloom: BloomFilter, path: str, mode: str = "errorifexists") -> BloomFilter:
    """Write the filter with its parameters and return it as stored at ``path``."""
    bloom.blocks.select("block", "words", F.lit(bloom.m).alias("m"), F.lit(bloom.k).alias("k")).write.mode(mode).parquet(path)
    return BloomFilter(bloom.blocks.sparkSession.read.parquet(path).select("block", "words"), bloom.m, bloom.k)


def bloom_load(spark: SparkSession, path: str) -> BloomFilter:
    """Read a saved filter; its size comes from its rows (an empty filter lets nothing pass)."""
    table = spark.read.parquet(path)
    m, k = table.select("m", "k").first() or (WORD_BITS, 1)
    return BloomFilter(table.select("block", "words"), m, k)


def bloom_probe(df: DataFrame, bloom: BloomFilter, keys: Sequence[str], types: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose key passes the filter: every member and some false positives."""
    cols = _keys(df, keys, types)
    blocks = bloom.blocks.select(F.col("block").alias("_block"), F.col("words").alias("_words"))
    set_there = [F.get("_words", i).bitwiseAND(bit) == bit for i, bit in enumerate(_bits(cols, bloom.k))]
    present = [c.isNotNull() for c in cols]
    return df.join(blocks, _block(cols, bloom.m, bloom.k) == blocks["_block"]).where(reduce(and_, [*present, *set_there])).drop("_block", "_words")


def bloom_semi_join(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], bloom: BloomFilter,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Exact left semi join, with the filter pruning ``left`` first."""
    pruned = bloom_probe(left, bloom, left_keys, types)
    cond = [pruned[a] == right[b] for a, b in zip(left_keys, right_keys, strict=True)]
    return pruned.join(right, cond, "left_semi")


def bloom_false_positives(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], bloom: BloomFilter,
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct keys of ``left`` that pass the filter but have no match in ``right``."""
    passing = bloom_probe(left.select(*left_keys), bloom, left_keys, types).distinct()
    renamed = right.select(*[F.col(b).alias(a) for a, b in zip(left_keys, right_keys, strict=True)])
    return passing.join(renamed, list(left_keys), "left_anti")


def differing_bits(a: BloomFilter, b: BloomFilter) -> DataFrame:
    """One row (set_bits, differing_bits): bits set in ``a``, and places where two filters of the same size differ."""
    left, right = (f.blocks.select("block", F.col("words").alias(name)) for f, name in ((a, "_a"), (b, "_b")))
    word = lambda name, i: F.coalesce(F.get(name, i), F.lit(0).cast("bigint"))
    ones = lambda value: reduce(lambda x, y: x + y, (F.bit_count(value(i)) for i in range(a.k)))
    total = lambda value, name: F.coalesce(F.sum(ones(value)), F.lit(0)).cast("bigint").alias(name)
    both = left.join(right, "block", "full")
    return both.agg(total(lambda i: word("_a", i), "set_bits"), total(lambda i: word("_a", i).bitwiseXOR(word("_b", i)), "differing_bits"))
