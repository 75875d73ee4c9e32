"""A stored index of the terms of a corpus, from which a search reads its own terms only.

The index is a folder with ``postings``, rows ``(term, filename, n, doc_terms)`` in hash
buckets of the term and sorted by it, and ``documents``, the number of all documents. Terms
are extracted once, when it is written; searches and scores start from the stored counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.terms import score_terms, term_frequencies

POSTING_SCHEMA = "term string, filename string, n bigint, doc_terms bigint, bucket int"
#: Folders that terms are spread over, and the least number of slices of each, so that a term found everywhere is written by several tasks.
BUCKETS, SLICES = 32, 4


def _bucket(term: Column | str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def write_term_index(corpus: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Index the (filename, contents) rows of ``corpus`` at ``path``."""
    postings = term_frequencies(corpus).withColumn("bucket", _bucket("term"))
    # With several slices for each shuffle partition, all of them get a like share to sort, however many there are.
    slices = max(SLICES, 4 * int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")) // BUCKETS)
    spread = postings.repartition("bucket", F.pmod(F.xxhash64("filename"), F.lit(slices))).sortWithinPartitions("bucket", "term")
    spread.write.mode(mode).partitionBy("bucket").parquet(f"{path}/postings")
    corpus.agg(F.count(F.lit(1)).alias("documents")).write.mode(mode).parquet(f"{path}/documents")


def read_postings(spark: SparkSession, path: str, terms: Sequence[str] | None = None) -> DataFrame:
    """(term, filename, n, doc_terms) of all terms, or of ``terms``, read from their buckets only."""
    postings = spark.read.schema(POSTING_SCHEMA).parquet(f"{path}/postings")
    if terms is not None:
        buckets = [r[0] for r in spark.createDataFrame([(t,) for t in terms], "term string").select(_bucket("term")).distinct().collect()]
        postings = postings.where(F.col("bucket").isin(buckets) & F.col("term").isin(list(terms)))
    return postings.drop("bucket")


def read_document_count(spark: SparkSession, path: str) -> Column:
    """The number of indexed documents, those without a term included, as a scalar subquery."""
    return spark.read.schema("documents bigint").parquet(f"{path}/documents").scalar()


def search_terms(spark: SparkSession, path: str, words: str) -> DataFrame:
    """(filename, matched, score): the files that hold any of ``words``, with how many and their summed TF-IDF.

    ``words`` are separated by spaces; their case, order and repetition don't matter.
    """
    wanted = sorted({w for w in words.lower().split(" ") if w})
    scores = score_terms(read_postings(spark, path, wanted), read_document_count(spark, path))
    return scores.groupBy("filename").agg(F.count(F.lit(1)).alias("matched"), F.sum("tf_idf").alias("score"))
