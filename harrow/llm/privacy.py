"""Removal of personal data, and of words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
Other words can reveal such an entity although they look harmless, for instance a name
that the corpus uses mostly next to one phone number. How strongly a word points to an
entity is estimated from all texts: the share of the word's occurrences that stand near
the entity, and the bits by which seeing the word makes the entity more likely. Words past
both thresholds are removed wherever they occur.

All of it runs in Spark expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.common import spare, stored
from harrow.sources.files import read_table

PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Kind(NamedTuple):
    """Personal data of one form: what a text with it contains, its pattern, and what holds for a true one."""

    name: str
    hint: str
    pattern: str
    valid: object


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


#: In the order in which spans are listed. The patterns never try a run of characters twice, so long texts take linear time.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"\A{PART}(?:\.{PART}){{3}}\z")),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", lambda m: F.length(digits(m)).between(13, 19) & F.call_function("luhn_check", digits(m))),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15)),
)

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
#: Characters on each side of an entity whose words are taken to be near it.
NEAR = 80
#: Different surroundings in which a word must stand near an entity before it can reveal it.
SURROUNDINGS = 3
#: Share of a word's occurrences near one entity, and the information in bits, from which on it is removed.
SHARE, BITS = 0.5, 8.0
#: Hash classes by which texts without a revealing word are told apart cheaply.
SLOTS = 1 << 14


def matches(text: Column, pattern: Column, kind: str, valid: object) -> Column:
    """The spans of a pattern's valid matches, in code points; what is between matches gives their places."""
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.array().cast(SPANS).alias("spans"), F.lit(0).alias("at"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.char_length(x["gap"])
        end = begin + F.char_length(x["match"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["match"].alias("value"))
        return F.struct(F.when(valid(x["match"]), F.array_append(a["spans"], span)).otherwise(a["spans"]).alias("spans"), end.alias("at"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, start, step, lambda a: a["spans"])


def personal_data(text: Column) -> Column:
    """The spans (kind, start, end, value) of all personal data in a text that is not NULL, by kind and then by place."""
    none = F.array().cast(SPANS)
    each = [F.when(F.contains(text, F.lit(k.hint)), matches(text, F.lit(k.pattern), k.name, k.valid)).otherwise(none) for k in KINDS]
    return F.concat(*each)


def terms(text: Column) -> Column:
    """The words of a text in lower case that are made of letters only, three at least."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?<![\p{L}\p{N}])\p{L}{3,}(?![\p{L}\p{N}])"), F.lit(0))


def revealing_terms(found: DataFrame) -> DataFrame:
    """(term, entity, share, bits) of the words that point to one entity; ``found`` has (text, spans) of all documents."""
    near = found.where(F.size("spans") > 0).select("text", F.explode("spans").alias("s"))
    before = F.substring("text", F.greatest(F.col("s.start") - NEAR, F.lit(0)) + 1, F.least(F.col("s.start"), F.lit(NEAR)))
    around = F.concat(before, F.lit(" . "), F.substring("text", F.col("s.end") + 1, F.lit(NEAR)))
    # Copies of a document repeat its surroundings; those count once, but every occurrence of a word does.
    places = near.select(F.col("s.value").alias("entity"), around.alias("around")).groupBy("entity", "around").agg(F.count(F.lit(1)).alias("n"))
    words = places.select("entity", "n", F.explode(F.array_distinct(terms(F.col("around")))).alias("term"))
    pairs = words.groupBy("term", "entity").agg(F.sum("n").alias("both"), F.count(F.lit(1)).alias("places")).where(F.col("places") >= SURROUNDINGS)
    pairs = stored(pairs, "words-near-entities")
    entities = places.groupBy("entity").agg(F.sum("n").alias("of_entity"))
    counts = found.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    total = places.agg(F.sum("n")).first()[0] or 0
    share = F.col("both") / F.greatest("of_term", "both")
    bits = F.log2(share * total / F.col("of_entity"))
    rated = pairs.join(counts, "term").join(entities, "entity").select("term", "entity", share.alias("share"), bits.alias("bits"))
    return rated.where((F.col("share") >= SHARE) & (F.col("bits") >= BITS))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``private`` (underscores go before the name if it is taken).

    Its fields are ``spans`` (kind, start, end in code points, value), first the personal
    data by kind and place, then the revealing words as kind ``term``; and ``text``, where
    ``[email]`` and the like stand in place of them. Spans of different kinds may overlap;
    words inside of personal data are no spans of their own. A NULL text counts as empty.
    Rows with the same or a NULL key are each judged by their own text.
    """
    out, body, base, more = spare(docs, "private"), spare(docs, "_body"), spare(docs, "_base"), spare(docs, "_terms")
    found = docs.withColumn(body, F.coalesce(F.col(text), F.lit(""))).withColumn(base, personal_data(F.col(body)))
    flagged = stored(revealing_terms(found.select(F.col(body).alias("text"), F.col(base).alias("spans"))).select("term").distinct(), "revealing-words")

    # A text is matched with the words only if one of its words is in a hash class of theirs.
    slot = lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int")
    slots = {r[0] for r in flagged.select(slot(F.col("term"))).distinct().collect()}
    marked = F.split(F.lit(",".join("1" if s in slots else "0" for s in range(SLOTS))), ",").cast("array<int>")
    maybe = found.select(F.col(body).alias("t")).withColumn("term", F.explode(F.array_distinct(F.filter(terms(F.col("t")), lambda w: F.get(marked, slot(w)) == 1))))
    maybe = maybe.select(F.sha2("t", 256).alias("_id"), "term") if slots else maybe.select(F.lit("").alias("_id"), "term").limit(0)
    held = maybe.join(flagged, "term", "left_semi").groupBy("_id").agg(F.array_sort(F.collect_set("term")).alias(more))
    joined = found.join(held, F.sha2(F.col(body), 256) == held["_id"], "left").drop("_id") if slots else found.withColumn(more, F.lit(None).cast("array<string>"))

    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(more, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    extra = F.when(F.col(more).isNotNull(), matches(F.col(body), pattern, "term", lambda m: F.lit(True))).otherwise(F.array().cast(SPANS))
    apart = F.filter(extra, lambda t: ~F.exists(F.col(base), lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    spans = spare(docs, "_spans")
    listed = joined.withColumn(spans, F.concat(F.col(base), apart))
    return listed.withColumn(out, F.struct(F.col(spans).alias("spans"), blanked(F.col(body), F.col(spans)).alias("text"))).drop(body, base, more, spans)


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with the name of its kind in place of every span; of overlapping spans the first one counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        clear = F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        mark = F.when(s["start"] >= a["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(a["done"], clear, mark).alias("done"), F.greatest(a["at"], s["end"]).alias("at"))

    return F.aggregate(ordered, start, step, lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.char_length(text))))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or words that reveal it, with counts and a checksum of the places."""
    found = sanitise(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", F.col("private.spans").alias("s"))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("s", lambda x: x["kind"] != "term")
    return found.select("doc_id", *(number(k.name) for k in KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))
