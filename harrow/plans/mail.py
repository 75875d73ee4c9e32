"""Mail corpus jobs over ``mail_files`` (file_id, filename, contents).

TF-IDF runs from a packed corpus: the small files are first written as deflate Avro
records (one record per file, with the record count stored beside them), and the
scores are computed from the records read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators import terms
from harrow.session import scratch
from harrow.sources import corpus, sinks, termindex
from harrow.sources.files import read_table

DUPLICATE_MAIL_FILES_SQL = """
SELECT filename, min(filename) OVER (PARTITION BY contents) AS original, count(*) OVER (PARTITION BY contents) AS copies
FROM mail_files WHERE octet_length(contents) > 0
QUALIFY count(*) OVER (PARTITION BY contents) > 1"""
CORPUS_DOCUMENT_COUNT_SQL = "SELECT count(*) AS documents FROM mail_files"
PACK_MAIL_CORPUS_SQL = "SELECT filename, contents FROM mail_files"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mail_files", ["filename", "contents"])


def mail_lines(spark: SparkSession, root: str) -> DataFrame:
    """(filename, line_no, line) of every decoded mail file, any line ending."""
    return terms.mail_lines(_files(spark, root))


def mail_terms(spark: SparkSession, root: str) -> DataFrame:
    """(filename, term): one row per kept term occurrence."""
    return terms.extract_terms(_files(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """(term, filename, n): kept term occurrences per file."""
    return terms.term_counts(_files(spark, root))


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """(term, filename, n, doc_terms): counts with each file's total of kept terms."""
    return terms.term_frequencies(_files(spark, root))


def pack_corpus_from(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> int:
    """Pack the mail files into a deflate-5 Avro corpus at ``out``; return the record count."""
    return corpus.pack_corpus(_files(spark, root), out, level=5, mode=mode)


def pack_mail_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack the mail files into compressed Avro records; return the records read back."""
    out = scratch(spark, "mail_corpus")
    pack_corpus_from(spark, root, out)
    return corpus.read_corpus(spark, out)


def corpus_document_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: the document count stored with the packed corpus."""
    out = scratch(spark, "mail_corpus")
    pack_corpus_from(spark, root, out)
    return corpus.corpus_count(spark, out)


def _stored_terms(files: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """The term frequencies of ``files``, written to ``path``: scoring reads them twice."""
    terms.term_frequencies(files).write.mode(mode).parquet(path)
    return files.sparkSession.read.parquet(path)


def run_tf_idf(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Standalone job: pack the files, count their terms, score every term, write the scores.

    Terms are extracted once, into ``out/terms``. Scores are computed once and stored as
    doubles in ``out/table``; the text output ``term TAB filename TAB score`` (at most 8
    decimals) in ``out/scores`` is formatted from that table. Returns the stored doubles.
    """
    packed = f"{out}/corpus"
    pack_corpus_from(spark, root, packed, mode)
    counted = _stored_terms(corpus.read_corpus(spark, packed), f"{out}/terms", mode)
    terms.score_terms(counted, corpus.corpus_count(spark, packed).scalar()).write.mode(mode).parquet(f"{out}/table")
    scores = spark.read.parquet(f"{out}/table")
    text = scores.select("term", "filename", F.expr("format_number(tf_idf, '0.########')").alias("tf_idf"))
    sinks.write_delimited(text, f"{out}/scores", "\t", mode)
    return scores


def run_mail_search(spark: SparkSession, root: str, out: str, words: str = "note data costs", mode: str = "errorifexists") -> DataFrame:
    """Standalone job: index the files in ``out/index`` and write those that hold any of ``words`` to ``out/found``, best first."""
    termindex.write_term_index(_files(spark, root), f"{out}/index", mode)
    found = termindex.search_terms(spark, f"{out}/index", words)
    found.orderBy(F.desc("score"), "filename").write.mode(mode).parquet(f"{out}/found")
    return spark.read.parquet(f"{out}/found")


def mail_search(spark: SparkSession, root: str, words: str = "note data costs") -> DataFrame:
    """(filename, matched, score): the mail files that best match ``words``, by TF-IDF."""
    return run_mail_search(spark, root, scratch(spark, "mail_search"), words)


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of every term in every mail file, from packed corpus to written scores."""
    return run_tf_idf(spark, root, scratch(spark, "tf_idf"))


def top_terms_per_document(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """(filename, rank, term, tf_idf): the ``k`` best-scoring terms of each file."""
    files = _files(spark, root)
    counted = _stored_terms(files, scratch(spark, "term_frequencies"))
    return terms.top_terms(terms.score_terms(counted, files.select(F.count(F.lit(1))).scalar()), k)


def mail_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """(term, filenames, df): sorted distinct files holding each term."""
    return terms.term_postings(_files(spark, root))


def duplicate_mail_files(spark: SparkSession, root: str) -> DataFrame:
    """(filename, original, copies) for non-empty files whose bytes equal another file's."""
    return terms.duplicate_files(_files(spark, root))
