"""TF-IDF over a corpus of (filename, contents) documents.

Each document is one row, so its kept terms, their counts and their total are computed
inside the row before anything shuffles. Document frequency is an aggregate per term
joined back on the term, not a window: a window by term would send every posting of a
common word to one task, while the join lets adaptive execution split a hot term across
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harrow.functions.text import decode_utf8, mail_terms, split_lines
from harrow.session import spread


def document_terms(corpus: DataFrame, name: str = "filename", contents: str = "contents") -> DataFrame:
    """(filename, terms, doc_terms): the kept terms of each document and their number."""
    return corpus.select(name, mail_terms(decode_utf8(F.col(contents))).alias("terms")).withColumn(
        "doc_terms", F.size("terms").cast("bigint")
    )


def extract_terms(corpus: DataFrame, name: str = "filename", contents: str = "contents") -> DataFrame:
    """(filename, term): one row per kept term occurrence."""
    return document_terms(spread(corpus.select(name, contents)), name, contents).select(name, F.explode("terms").alias("term"))


def count_within(terms: str) -> Column:
    """Array of (term, n) for an array of terms.

    Equal terms stand side by side once sorted, so a term occurs as often as the next one begins after it.
    """
    # Arrays used inside lambdas are bound as elements first, or they would be computed anew for every term.
    once = lambda value, body: F.transform(F.array(value), body)[0]
    firsts = lambda ordered: F.filter(
        F.transform(ordered, lambda t, i: F.struct(t.alias("term"), i.alias("at"))),
        lambda f: (f["at"] == 0) | (f["term"] != F.get(ordered, f["at"] - 1)),
    )
    counts = lambda found: F.transform(found, lambda f, i: F.struct(
        f["term"].alias("term"), (F.coalesce(F.get(found, i + 1)["at"], F.size(terms)) - f["at"]).cast("bigint").alias("n")))
    return once(F.sort_array(terms), lambda ordered: once(firsts(ordered), counts))


def explode_counts(docs: DataFrame, name: str) -> DataFrame:
    """(term, filename, n, doc_terms) of each row of ``document_terms``, counted within the row."""
    return docs.select(name, "doc_terms", F.explode(count_within("terms")).alias("c")).select("c.term", name, "c.n", "doc_terms")


def term_frequencies(corpus: DataFrame, name: str = "filename", contents: str = "contents") -> DataFrame:
    """(term, filename, n, doc_terms): occurrences per term and document, with the document's total.

    Terms are counted within their row, so a task needs no memory for those of all its
    documents. Only rows that share their name with another are added up by key.
    """
    names = corpus.groupBy(F.col(name).alias("_name")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = names.where(F.col("_rows") > 1).select("_name")
    docs, same = spread(corpus.select(name, contents)), F.col(name).eqNullSafe(F.col("_name"))
    single, several = (
        explode_counts(document_terms(docs.join(repeated, same, how), name, contents), name) for how in ("left_anti", "left_semi")
    )
    summed = several.groupBy("term", name, "doc_terms").agg(F.sum("n").alias("n"))
    return single.unionByName(summed)


def term_counts(corpus: DataFrame, name: str = "filename", contents: str = "contents") -> DataFrame:
    """(term, filename, n): occurrences of each kept term per document."""
    return term_frequencies(corpus, name, contents).select("term", name, "n")


def tf_idf(corpus: DataFrame, name: str = "filename", contents: str = "contents", documents=None) -> DataFrame:
    """(term, filename, tf_idf) = n / doc_terms * log10(N / df); no smoothing.

    ``N`` counts every document, empty ones included; it is a scalar subquery over the
    corpus unless ``documents`` (a number or a one-value column) is given. A term in
    every document scores 0 and is kept.
    """
    n_docs = corpus.select(F.count(F.lit(1))).scalar() if documents is None else F.lit(documents)
    return score_terms(term_frequencies(corpus, name, contents), n_docs, name)


def score_terms(freqs: DataFrame, n_docs: Column, name: str = "filename") -> DataFrame:
    """(term, filename, tf_idf) of counted terms; a plan reads ``freqs`` twice, so store them if they are costly."""
    df = freqs.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return freqs.join(df, "term").select(
        "term", name,
        (F.col("n") / F.col("doc_terms") * F.log10(n_docs.cast("double") / F.col("_df"))).alias("tf_idf"),
    )


def top_terms(scores: DataFrame, k: int = 5, name: str = "filename", score: str = "tf_idf") -> DataFrame:
    """Per document, the ``k`` highest scores, ties by term ascending, with ``rank`` 1..k.

    Scores move to their document's partition before they are sorted. Otherwise each task that
    reads them would sort all it reads, which is far more in memory than in a compressed file.
    """
    w = Window.partitionBy(name).orderBy(F.col(score).desc(), F.col("term").asc())
    return (
        scores.repartition(name).withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(name, "rank", "term", score)
    )


def term_postings(corpus: DataFrame, name: str = "filename", contents: str = "contents", salt: int = 16) -> DataFrame:
    """(term, filenames, df): the sorted distinct documents holding each term.

    The documents of a term are first gathered in ``salt`` slices, so a term found in
    every document is collected by many tasks before the final merge of its slices. The
    pairs move to their slice before they are gathered: a task that extracts terms keeps none.
    """
    docs = document_terms(spread(corpus.select(name, contents)), name, contents)
    pairs = docs.select(name, F.explode(F.array_distinct("terms")).alias("term"))
    placed = pairs.withColumn("_slice", F.pmod(F.xxhash64(name), F.lit(salt))).repartition("term", "_slice")
    sliced = placed.groupBy("term", "_slice").agg(F.collect_set(name).alias("_names"))
    return sliced.groupBy("term").agg(F.array_sort(F.flatten(F.collect_list("_names"))).alias("filenames")).select(
        "term", "filenames", F.size("filenames").cast("bigint").alias("df")
    )


def mail_lines(corpus: DataFrame, name: str = "filename", contents: str = "contents") -> DataFrame:
    """(filename, line_no, line): the decoded lines of each document, whatever its line endings."""
    return corpus.select(name, F.posexplode(split_lines(decode_utf8(F.col(contents)))).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int")
    ).select(name, "line_no", "line")


def duplicate_files(corpus: DataFrame, name: str = "filename", contents: str = "contents") -> DataFrame:
    """(filename, original, copies) for every non-empty document whose bytes equal another's.

    Documents are grouped by (length, SHA-256, xxhash64) of their bytes rather than by
    the bytes themselves, so the shuffle carries a fixed-size key per file instead of
    whole documents, and a group of a million copies is combined map-side.
    """
    keyed = corpus.where(F.length(contents) > 0).select(
        name,
        F.length(contents).alias("_len"),
        F.sha2(F.col(contents), 256).alias("_sha"),
        F.xxhash64(contents).alias("_xx"),
    )
    groups = (
        keyed.groupBy("_len", "_sha", "_xx")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(name).alias("original"))
        .where(F.col("copies") > 1)
    )
    return keyed.join(groups, ["_len", "_sha", "_xx"]).select(name, "original", "copies")
