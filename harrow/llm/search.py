"""Ranked search: the best documents for each of a set of texts.

Documents are spread over the cluster. Every batch of them is an index of its own, with one
list of documents per search term, in descending order of how much the term adds to a
document's score. The lists are read from the top, all at the same pace. What has been read
of a document is the least it can score; the next entries of the lists that it has not been
seen in tell the most. Reading ends when no other document can come among the best, no tie is
open and the scores of the best are exact. The best of all batches are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.llm.common import stored
from harrow.sources.files import read_table

#: Texts searched for in one pass over the documents; their terms are held by the driver and every task.
AT_ONCE = 1000
#: Entries first read from every list; each later round reads as many as all before it.
FIRST_READ = 256
#: Search terms whose places in a batch are looked at together, which bounds the memory for very long search texts.
TERMS_AT_ONCE = 64

#: Column that carries the name of a search.
NAME = "_name"

#: ASCII letters and digits and all bytes of other characters belong to terms; A-Z is lower-cased, the rest separates.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; None has none."""
    return (text or b"").translate(TERM_BYTES).split()


class Searches(NamedTuple):
    """Search texts as sets of term numbers, with the corpus figures that score them."""

    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    length: int


def term_counter(vocabulary: dict[bytes, int]):
    """A function over Arrow batches (id, text) giving (id, n_terms, terms, counts); ``terms`` holds only those searched for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].to_pylist():
                found = text_terms(text)
                sizes.append(len(found))
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                terms.append(list(held))
                counts.append(list(held.values()))
            columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_terms", "terms", "counts"])

    return count


def best(lists: Sequence[tuple[np.ndarray, np.ndarray]], documents: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``documents`` numbered documents and their scores, in descending order.

    Each list has document numbers and what they gain, most first. Equal scores go to the
    smaller number. Documents that score less than ``least`` (at least 1) may be left out.
    """
    low = np.zeros(documents, np.int64)
    seen = np.zeros((documents, len(lists)), bool)
    read, ahead = 0, FIRST_READ
    while True:
        for t, (docs, gains) in enumerate(lists):
            low[docs[read:ahead]] += gains[read:ahead]
            seen[docs[read:ahead], t] = True
        read, ahead = ahead, 2 * ahead
        left = np.array([gains[read] if read < gains.size else 0 for _, gains in lists], np.int64)
        bar = max(least, int(np.partition(low, -k)[-k]) if documents > k else 0)
        high = low + left.sum()
        for t in range(0, len(lists), TERMS_AT_ONCE):
            high -= seen[:, t : t + TERMS_AT_ONCE] @ left[t : t + TERMS_AT_ONCE]
        able = np.flatnonzero(high >= bar)
        if (low[able] == high[able]).all():
            order = able[np.argsort(-low[able], kind="stable")][:k]
            return order, low[order]


def ranker(searches: Searches, k: int):
    """A function over Arrow batches of counted documents giving each task's best: (search, id, score)."""

    def gains_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(term, document, gain) of all places where a document holds a search term, by term and falling gain."""
        size = np.array([50 + 50 * n * searches.documents // searches.length for n in batch["n_terms"].to_pylist()], np.int64)
        doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
        term, n = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        gain = searches.weights[term] * (1_000_000_000 * n // (1000 * n + 20 * size[doc]))
        order = np.lexsort((-gain, term))
        return term[order], doc[order], gain[order]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: list[list[tuple]] = [[] for _ in searches.terms]
        for batch in batches:
            batch = batch.sort_by([("id", "ascending")])
            ids = batch["id"].to_pylist()
            term, doc, gain = gains_of(batch)
            at = np.searchsorted(term, np.arange(searches.weights.size + 1))
            for s, terms in enumerate(searches.terms):
                lists = [(doc[at[t] : at[t + 1]], gain[at[t] : at[t + 1]]) for t in terms if at[t] < at[t + 1]]
                if not lists:
                    continue
                least = top[s][-1][0] if len(top[s]) == k else 1
                found = [(int(score), ids[d]) for d, score in zip(*best(lists, batch.num_rows, k, least))]
                top[s] = sorted(top[s] + found, key=lambda x: (-x[0], x[1] is not None, x[1]))[:k]
        rows = [(s, i, score) for s, found in enumerate(top) for score, i in found]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["search", "id", "score"])

    return rank


def search_block(docs: DataFrame, texts: Sequence[bytes | None], k: int) -> DataFrame:
    """(search, id, score, rank) of the best of ``docs`` (id, text) for every text, by its place in ``texts``."""
    distinct = [sorted(set(text_terms(t))) for t in texts]
    vocabulary = {term: n for n, term in enumerate(sorted(set(chain(*distinct))))}
    counted = stored(docs.mapInArrow(term_counter(vocabulary), "id bigint, n_terms bigint, terms array<int>, counts array<bigint>"), "search-terms")
    documents, length = counted.select(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    terms = [np.array([vocabulary[t] for t in ts], np.int64) for ts in distinct]
    searches = Searches(terms, np.array(weights, np.int64), documents, max(length, 1))
    found = counted.where(F.size("terms") > 0).mapInArrow(ranker(searches, k), "search bigint, id bigint, score bigint")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, texts: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", name: str = "item_id", query: str = "text") -> DataFrame:
    """(``name``, rank, ``key``, score): the ``k`` best documents for each row of ``texts``.

    A term is a run of letters and digits, with A-Z in lower case and every character beyond
    ASCII taken for a letter. A search counts each of its terms once; rare terms weigh more,
    and repeats in a document add less and less, the later the longer it is. Only scores above
    0 are ranked, and equal ones by ascending key, NULL first.

    Keys are integers. Documents with a NULL text or without a term are never found, rows with
    the same key are ranked each by their own text, and so are searches with the same name. An
    empty or NULL search finds nothing. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    kind = texts.schema[name].dataType.simpleString()
    results = []
    for block in batched(texts.select(F.col(name), F.col(query).cast("binary")).toLocalIterator(), AT_ONCE):
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"search bigint, {NAME} {kind}")
        results.append(search_block(rows, [row[1] for row in block], k).join(names, "search"))
    empty = spark.createDataFrame([], f"search bigint, id bigint, score bigint, rank int, {NAME} {kind}")
    return reduce(DataFrame.unionByName, results, empty).select(F.col(NAME).alias(name), "rank", F.col("id").alias(key), "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that resemble each benchmark item most."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return search(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
