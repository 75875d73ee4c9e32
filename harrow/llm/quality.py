"""Quality rules: a table of thresholds compiled into one projection.

``MEASURES`` says how each figure is taken from a text, ``RULES`` which range of it a
good document has. ``judge`` turns both into columns built from Spark functions only, so
a scan of the documents is all that runs: no shuffle, no Python. Every intermediate value
is bound once, so a filter on the verdict costs no more than the verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.common import SPACES, let, spare, words
from harrow.sources.files import read_table

#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "with", "as", "be", "by", "this", "from", "or", "a", "are",
    "der", "die", "das", "und", "ist", "von", "mit", "zu", "den", "ein", "eine", "nicht", "auf", "für", "auch", "im", "sich", "des",
    "le", "la", "les", "et", "est", "une", "un", "du", "que", "qui", "pour", "dans", "pas", "sur", "avec", "au", "ne",
    "el", "los", "las", "y", "es", "una", "por", "con", "para", "se", "no", "del", "lo", "al", "su", "como", "más",
)


class Rule(NamedTuple):
    """A good document has ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: Ranges of the ratios below that prose keeps to.
RULES = (
    Rule("mean_word_length", 2.5, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("marks_per_word", None, 0.5),
    Rule("stop_word_share", 0.04, None),
    Rule("duplicate_line_share", None, 0.5),
)


def _without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def _repeated(tokens: Column) -> Column:
    """Words that lie in a three-word window occurring at least twice in the text.

    Windows are sorted by a 64-bit hash, so equal ones are neighbours; the places of the
    repeated ones, in text order, then give the words they cover.
    """
    places = F.sequence(F.lit(0), F.size(tokens) - 3)
    windows = F.transform(places, lambda i: F.struct(F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]).alias("h"), i.alias("i")))

    def twice(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n"), (p + 3).alias("end"))
    covered = F.aggregate(let(F.sort_array(windows), twice), start, step, lambda a: a["n"])
    return F.when(F.size(tokens) < 4, F.lit(0)).otherwise(covered)


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, min_words: int = 50, repeat_percent: int = 50) -> DataFrame:
    """Add a struct column ``quality`` (underscores go before the name if it is taken).

    Its fields are the counts (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``), each ratio named in ``rules``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``repeat_percent`` percent of them in repeated
    three-word windows), ``failed`` (the measures out of range) and ``kept``.
    A NULL or blank text has no words, so it fails; ratios without a base are 0.
    """
    verdict = let(F.coalesce(F.col(text), F.lit("")), lambda body: let(words(body), lambda tokens: let(
        counted(body, tokens), lambda n: judged(n, rules, min_words, repeat_percent))))
    return docs.withColumn(spare(docs, "quality"), verdict)


def counted(body: Column, tokens: Column) -> Column:
    """Every count that a rule needs, from a text and its words."""
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    count = lambda c, name: c.cast("bigint").alias(name)
    repeated_lines = lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))
    return F.struct(
        count(F.size(tokens), "n_words"),
        count(_without(body, SPACES), "word_chars"),
        count(F.char_length(body) - _without(body, "#*$%&|<>"), "n_symbols"),
        let(lines, repeated_lines).alias("lines"),
        count(_repeated(tokens), "n_repeat_words"),
        count(F.char_length(body) - _without(body, "!?{}[]=~^_\\"), "n_marks"),
        count(F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))), "n_stop_words"),
    )


def judged(n: Column, rules: Sequence[Rule], min_words: int, repeat_percent: int) -> Column:
    """The counts, the measures that ``rules`` name, and what they say of the text."""
    ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    measures = {
        "mean_word_length": ratio(n["word_chars"], n["n_words"]),
        "symbols_per_word": ratio(n["n_symbols"], n["n_words"]),
        "marks_per_word": ratio(n["n_marks"], n["n_words"]),
        "stop_word_share": ratio(n["n_stop_words"], n["n_words"]),
        "duplicate_line_share": ratio(n["lines"]["again"], n["lines"]["all"]),
    }
    outside = []
    for r in rules:
        m = measures[r.measure]
        low, high = (F.lit(False) if r.low is None else m < r.low), (F.lit(False) if r.high is None else m > r.high)
        outside.append(F.when(low | high, F.lit(r.measure)))
    failed = F.array_compact(F.array(*outside)) if outside else F.array().cast("array<string>")
    base_failed = (n["n_words"] < min_words) | (100 * n["n_repeat_words"] > repeat_percent * n["n_words"])
    return F.struct(
        *(n[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")),
        n["lines"]["again"].cast("bigint").alias("n_dup_lines"),
        *(measures[r.measure].alias(r.measure) for r in rules),
        base_failed.alias("base_failed"), failed.alias("failed"), (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    q = F.col("quality")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", *(q[c].alias(c) for c in columns))
