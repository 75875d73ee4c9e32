"""Operators over text lines: tokens, word counts, token grep and inverted indexes.

Every count is a ``groupBy().count()``, so Spark combines counts map-side before the
shuffle: a word that fills a third of all lines still sends one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.functions.text import split_tokens, strip_cr


def tokenize(
    lines: DataFrame, mode: str = "collapse", line: str = "line", keep: tuple[str, ...] = ("line_id",),
    sep: str = " ",
) -> DataFrame:
    """One row per token: the ``keep`` columns, the zero-based ``position`` and the ``token``."""
    tokens = split_tokens(strip_cr(F.col(line)), mode, sep)
    return lines.select(*keep, F.posexplode(tokens).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int")
    )


def words(lines: DataFrame, mode: str = "collapse", line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, as column ``word``."""
    return lines.select(*keep, F.explode(split_tokens(strip_cr(F.col(line)), mode)).alias("word"))


def word_count(lines: DataFrame, mode: str = "collapse", line: str = "line") -> DataFrame:
    """(word, n): occurrences of each distinct token, case and punctuation kept."""
    return words(lines, mode, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(lines: DataFrame, by: str = "file_name", mode: str = "collapse", line: str = "line") -> DataFrame:
    """(by, word, n): word counts within each value of ``by``, for many files at once."""
    return words(lines, mode, line, keep=(by,)).groupBy(by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 20, word: str = "word", n: str = "n") -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of k rows
    per task, so no task sorts the whole vocabulary; the ranking window then sees k rows.
    """
    top = counts.orderBy(F.col(n).desc(), F.col(word).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(n).desc(), F.col(word).asc())).cast("int")
    return top.select(rank.alias("rank"), word, n)


def grep_count(lines: DataFrame, needle: str, mode: str = "escaped", line: str = "line") -> DataFrame:
    """(word, n) for each distinct token that contains ``needle`` as a literal substring."""
    # Lines without the needle cannot hold a matching token; drop them before splitting.
    hits = lines.where(F.col(line).contains(needle))
    return (
        words(hits, mode, line)
        .where(F.col("word").contains(needle))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def split_records(records: DataFrame, record: str = "record", sep: str = ",") -> DataFrame:
    """(url, term) for every term occurrence of ``url,term,term,...`` records."""
    fields = split_tokens(F.col(record), "plain", sep)
    return (
        records.select(fields.alias("_f"))
        .where(F.size("_f") > 1)
        .select(F.get(F.col("_f"), 0).alias("url"), F.explode(F.slice("_f", 2, 1 << 30)).alias("term"))
    )


def inverted_index(records: DataFrame, record: str = "record", sep: str = ",") -> DataFrame:
    """(term, urls): the sorted URL of every occurrence of each term, repeats kept.

    Occurrences are first counted per (term, url) with a map-side combine, so the
    shuffle carries one row per pair; the list repeats each url by its count.
    """
    pairs = split_records(records, record, sep).groupBy("term", "url").agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.array_repeat(F.col("url"), F.col("_n").cast("int"))
    return pairs.groupBy("term").agg(F.sort_array(F.flatten(F.collect_list(repeated))).alias("urls"))
