"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join. The words of a line are put in one order for all lines,
rare words first. Two lines whose word sets are similar enough then share one of their
first few words (the prefix filter); how far the shared word stands from the end and how
long the lines are rule out part of the rest (the positional and length filters). A
fingerprint of 128 parity bits then gives a lower bound of how many words two lines do not
share, which rules out nearly all lines that have only a rare word in common. The others
are confirmed on their whole sets.

Lines with the same set count as one throughout. A crowd of near copies is compared with
its earliest line first; only lines that this leaves standing meet the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.common import settled, spare, stored, words
from harrow.sources.files import read_table

#: Words are classed by the top bits of their hash; the classes' frequencies give the order of words.
SLOT_BITS = 18
LOW = 64 - SLOT_BITS
#: Lines meet by the words of one part after the other, so the disk holds the shuffled words of one part only.
PARTS = 4


def hashed(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def slot(h: Column) -> Column:
    return F.shiftrightunsigned(h, LOW).cast("int")


def rarity(docs: DataFrame) -> Column:
    """A constant array: element i ranks word class i by how often its words occur in all of ``docs``.

    It has 262,144 numbers at any input size, so it may pass through the driver.
    """
    seen = docs.select(F.explode(words(F.col("text"))).alias("w")).groupBy(slot(hashed(F.col("w"))).alias("slot")).count()
    often = {r["slot"]: r["count"] for r in seen.collect()}
    order = sorted(range(1 << SLOT_BITS), key=lambda i: (often.get(i, 0), i))
    ranks = sorted(range(len(order)), key=order.__getitem__)
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<int>")


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc, line, words) of each line with a word: its distinct words as hashes."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(r"\S"))
    return lines.select("doc", "line", F.array_distinct(F.transform(words(F.col("text")), hashed)).alias("words"))


def rare_first(ranks: Column) -> Column:
    """``words`` as numbers that sort from rare to frequent, in that order.

    In a word's hash the rank of its class takes the place of the class, so different
    hashes stay different.
    """

    def number(h: Column) -> Column:
        rank = F.get(ranks, slot(h)) - (1 << SLOT_BITS - 1)
        return F.shiftleft(rank.cast("bigint"), LOW).bitwiseOR(h.bitwiseAND(F.lit((1 << LOW) - 1)))

    return F.sort_array(F.transform("words", number))


def parities(half: int) -> Column:
    """64 bits: which of the word classes of this half (0 or 1) have an odd number of ``words``.

    Every word that only one of two lines has changes one bit, so lines differ in at least
    as many words as bits.
    """

    def flip(bits: Column, word: Column) -> Column:
        own = F.shiftrightunsigned(word, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(1 - half))
        return bits.bitwiseXOR(F.call_function("shiftleft", own.cast("bigint"), word.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate("words", F.lit(0).cast("bigint"), flip)


def word_sets(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, words) of the lines that ``wanted`` (id: doc and line) names.

    Their places are stored first: Spark then knows how few they are and need not move the texts.
    """
    places = stored(wanted.groupBy("id.doc").agg(F.collect_set("id.line").alias("places")), "wanted-lines")
    near = docs.join(places, "doc").select("doc", F.transform(F.split("text", "\n"), lambda x, i: F.when(F.array_contains("places", i), x).otherwise("")).alias("l"))
    lines = lines_of(near.select("doc", F.array_join("l", "\n").alias("text")))
    return lines.select(F.struct("doc", "line").alias("id"), "words")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``x`` of those stored pairs of lines (x, y) whose whole word sets are similar enough."""
    sets = settled(lambda: word_sets(pairs.select(F.col("x").alias("id")).union(pairs.select("y")), docs), "line-words")
    both = pairs.join(sets.toDF("x", "_x"), "x").join(sets.toDF("y", "_y"), "y")
    shared = F.size(F.array_intersect("_x", "_y"))
    return both.where(100 * shared >= percent * (F.size("_x") + F.size("_y") - shared)).select("x").distinct()


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc, lines): which lines of ``docs`` (doc, text) repeat an earlier line, by their places from 0."""
    ordered = lines_of(docs).withColumn("words", rare_first(rarity(docs)))
    n = F.size("words")
    prefix = F.slice("words", 1, n - F.floor((n * percent + 99) / 100).cast("int") + 1)
    keys = (F.xxhash64("words").alias("k"), F.xxhash64(F.lit(1), "words").alias("k2"))
    about = (n.alias("n"), parities(0).alias("even"), parities(1).alias("odd"), F.transform(prefix, lambda w: F.hash(w)).alias("prefix"))
    lines = stored(ordered.select("doc", "line", *keys, *about), "lines")

    # One row per distinct set, for its earliest line. Small sets resemble equal ones only and go no further.
    firsts = lines.groupBy("k", "k2").agg(F.min(F.struct("doc", "line", "n", "even", "odd", "prefix")).alias("f"))
    sets = stored(firsts.where(F.col("f.n") * (100 - percent) >= percent).select("f.*"), "line-sets")

    def marks(sets: DataFrame, part: int) -> DataFrame:
        found = sets.select(F.struct("doc", "line").alias("id"), "n", "even", "odd", F.posexplode("prefix").alias("at", "word"))
        return found.where(F.pmod("word", F.lit(PARTS)) == part)

    def pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
        a, b = (df.select("word", *(F.col(c).alias(s + c) for c in ("id", "n", "at", "even", "odd"))) for df, s in ((later, "x"), (earlier, "y")))
        xn, yn = F.col("xn"), F.col("yn")
        long_enough = 100 * F.least(xn, yn) >= percent * F.greatest(xn, yn)
        near_start = (100 + percent) * F.least(xn - F.col("xat"), yn - F.col("yat")) >= percent * (xn + yn)
        unshared = sum(F.bit_count(F.col("x" + c).bitwiseXOR(F.col("y" + c))) for c in ("even", "odd"))
        alike = (100 + percent) * unshared <= (100 - percent) * (xn + yn)
        met = a.join(b, "word").where(long_enough & near_start & alike & (F.col("yid") < F.col("xid")))
        return met.select(F.col("xid").alias("x"), F.col("yid").alias("y")).distinct()

    def similar(met: Callable[[int], DataFrame]) -> DataFrame:
        """The lines confirmed by the pairs that ``met`` finds in each part of the words."""
        found = lambda: reduce(DataFrame.union, [stored(met(part), "line-pairs") for part in range(PARTS)]).distinct()
        return settled(lambda: confirmed(settled(found, "line-pairs"), docs, percent), "near-lines")

    def with_earliest(part: int) -> DataFrame:
        # Of two lines equally long, one of even fewer first words is shared, which is enough for the crowds.
        starts = marks(sets, part).where((100 + percent) * F.col("at") <= (100 - percent) * F.col("n"))
        heads = starts.groupBy("word").agg(F.min(F.struct("id", "n", "at", "even", "odd")).alias("f"), F.count(F.lit(1)).alias("lines"))
        return pairs(starts, heads.where("lines > 1").select("word", "f.*"))

    # The earliest line of each word comes first, and what it leaves then meets all others.
    gone = similar(with_earliest)
    left = stored(sets.join(gone.select("x.doc", "x.line"), ["doc", "line"], "left_anti"), "lines-left")
    more = similar(lambda part: pairs(marks(left, part), marks(sets, part)))
    near = gone.union(more).distinct().select("x.doc", "x.line", F.lit(True).alias("near"))

    firsts = lines.groupBy("k", "k2").agg(F.min(F.struct("doc", "line")).alias("first"), F.count(F.lit(1)).alias("copies"))
    near = near.select(F.struct("doc", "line").alias("first"), "near")
    verdict = firsts.join(near, "first", "left").where(F.col("near") | (F.col("copies") > 1)).select("k", "k2", "first", F.coalesce("near", F.lit(False)).alias("near"))
    again = lines.join(verdict, ["k", "k2"]).where(F.col("near") | (F.struct("doc", "line") != F.col("first")))
    return again.groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of the corpus, and how many were removed.

    A line repeats another when their sets of words (in lower case) share at least
    ``percent`` percent of their union, be the other one removed or not. Earlier is the line
    of the smaller ``key``, or the one further up in the same document. Lines without a word
    stay; so does a NULL text. Documents that lose every line stay with an empty text.
    Rows with the same key, or with a NULL key, count as one document each time: equal lines
    at the same place in them are all kept or all removed, and so are near copies of one. The count is in
    ``removed_lines``, with underscores before the name if ``docs`` has such a column.
    """
    out, gone = spare(docs, "removed_lines"), spare(docs, "_repeated")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = settled(lambda: repeated_lines(texts, percent), "repeated-lines")
    found = found.select(F.struct("doc").alias("_doc"), F.col("lines").alias(gone))
    joined = docs.join(found, F.struct(F.col(key).alias("doc")) == found["_doc"], "left").drop("_doc")
    lines = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(gone, i))
    kept = F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))
    return joined.withColumn(text, kept).withColumn(out, F.coalesce(F.size(gone), F.lit(0))).drop(gone)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines removed that an earlier one already has, exactly or nearly."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
