"""Near-duplicate vectors by collision counting.

Vectors at a small angle lie close together on any line they are projected to. Every
vector is projected to many random lines; on each, sorted, it collides with those in a
window around it. Pairs that collide on enough lines are verified by their exact cosine.
The window and the count follow from the wanted similarity, so that a true pair is missed
about once in a million.

A first line cuts each label into strips, of which only neighbours can hold similar
vectors, and strips into blocks of bounded size; a task compares two blocks. It reports one
row per vector, not per pair: how many vectors it links to there, and the smallest vector
it is connected with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.common import stored
from harrow.llm.components import components
from harrow.sources.files import read_table

#: Lines, the half width of a window in standard deviations of a true pair's distance, and the collisions that count.
LINES, WIDTH, COLLISIONS = 16, 2.5, 12
#: Vectors in a block, about.
BLOCK = 3000


def lines(dimensions: int) -> np.ndarray:
    """Random unit vectors, the same in every task; the first one cuts the strips."""
    drawn = np.random.default_rng(11).standard_normal((LINES + 1, dimensions))
    return (drawn / np.linalg.norm(drawn, axis=1, keepdims=True)).T


def spread(dimensions: int, similarity: float) -> tuple[float, float]:
    """Largest distance of two similar unit vectors, and its standard deviation on a random line."""
    distance = math.sqrt(2 - 2 * similarity)
    return distance, distance / math.sqrt(dimensions)


def strips(vectors: DataFrame, similarity: float) -> DataFrame:
    """(id, label, size, strip, vector) of the vectors that can link; the vector as packed doubles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, label, vector in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "vector"))):
                v = np.array(vector if vector else [np.nan], np.float64)
                norm = np.linalg.norm(v)
                if not 0 < norm < np.inf:
                    continue
                distance, deviation = spread(v.size, similarity)
                at = float(v @ lines(v.size)[:, 0] / norm)
                rows.append((i, label, v.size, math.floor(at / max(min(distance, 6 * deviation), 1e-6)), v.tobytes()))
            kinds = (batch.schema.field("id").type, batch.schema.field("label").type, pa.int32(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["id", "label", "size", "strip", "vector"])

    kind = {c: vectors.schema[c].dataType.simpleString() for c in ("id", "label")}
    schema = f"id {kind['id']}, label {kind['label']}, size int, strip bigint, vector binary"
    return vectors.where("id is not null and label is not null").mapInArrow(cut, schema)


def collisions(x: np.ndarray, y: np.ndarray, half: float) -> np.ndarray:
    """On how many lines each row of ``x`` has each row of ``y`` in its window (both: one column per line)."""
    count = np.zeros((len(x), len(y)), np.uint8)
    for j in range(x.shape[1]):
        order = np.argsort(y[:, j])
        ranked = y[order, j]
        first, last = np.searchsorted(ranked, x[:, j] - half, "left"), np.searchsorted(ranked, x[:, j] + half, "right")
        for i, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
            count[i, order[a:b]] += 1
    return count


def linked(x: np.ndarray, y: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of the pairs of ``x`` and ``y`` with at least this cosine."""
    across = lines(x.shape[1])[:, 1:]
    norms = [np.linalg.norm(v, axis=1) for v in (x, y)]
    half = WIDTH * spread(x.shape[1], similarity)[1]
    i, j = np.nonzero(collisions(x @ across / norms[0][:, None], y @ across / norms[1][:, None], half) >= COLLISIONS)
    exact = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 100_000]], y[j[k : k + 100_000]]) for k in range(0, max(i.size, 1), 100_000)])
    good = exact / (norms[0][i] * norms[1][j]) >= similarity
    return i[good], j[good]


def smallest_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that links (i, j) connect it with."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[i], least[j])
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        least = least[least]
        if (least == before).all():
            return least


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: the key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label are linked when their cosine, in double precision, is at least
    ``similarity``. ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest key that links lead to, and ``kept`` marks the row that has it. A NULL
    label or key, a NULL, empty or zero vector, and one with NULL or non-finite parts link
    with nothing, and neither do vectors of different length. Rows with the same key are one
    node with the links of all of them.
    """
    named = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = stored(strips(named, similarity), "vectors")
    # Equal vectors are compared once and counted as often as they occur.
    group = ["label", "size", "strip", "vector"]
    sets = usable.groupBy(group).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    sets = stored(sets, "distinct-vectors")
    cell = ["label", "size", "strip"]
    parts = sets.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    dealt = sets.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")))
    members = F.collect_list(F.struct("id", "n", "vector")).alias("members")
    blocks = stored(dealt.groupBy(*cell, "part").agg(members), "vector-blocks")
    other = blocks.toDF("label", "size", "_strip", "_part", "_members").withColumn("strip", F.explode(F.array(F.col("_strip"), F.col("_strip") - 1)))
    pairs = blocks.join(other, cell).where("strip < _strip or part <= _part")
    pairs = pairs.select("members", "_members", ((F.col("strip") == F.col("_strip")) & (F.col("part") == F.col("_part"))).alias("same"))
    kind = vectors.schema[key].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                sides = [batch.column(c)[r].values for c in ("members", "_members")]
                x, y = (np.frombuffer(b"".join(s.field("vector").to_pylist()), np.float64).reshape(len(s), -1) for s in sides)
                ids = [s.field("id") for s in sides]
                n = [s.field("n").to_numpy() for s in sides]
                i, j = linked(x, y, similarity)
                if batch.column("same")[r].as_py():
                    i, j = i[i < j], j[i < j]
                counts = np.bincount(i, n[1][j], len(x)), np.bincount(j, n[0][i], len(y))
                both = pa.concat_arrays(ids)
                rank = np.argsort(np.argsort(both.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
                least = smallest_connected(len(both), rank[i], rank[j + len(x)])
                by_rank = np.argsort(rank)
                total = np.concatenate(counts).astype(np.int64)
                some = np.flatnonzero(total)
                lead = both.take(pa.array(by_rank[least[rank[some]]]))
                yield pa.RecordBatch.from_arrays([both.take(pa.array(some)), lead, pa.array(total[some])], names=["a", "b", "n"])

    found = stored(pairs.repartition(F.xxhash64("members", "_members")).mapInArrow(compare, f"a {kind}, b {kind}, n bigint"), "vector-links")
    copies = usable.join(sets.withColumnsRenamed({"id": "rep", "n": "copies"}), group).select("id", "rep", "copies")
    copies = stored(copies, "vector-copies")
    groups = components(found.select("a", "b").union(copies.select("id", "rep")))
    near = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("near"))
    counted = copies.join(near, "rep", "left").groupBy("id").agg(F.max(F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    out = vectors.select(F.col(key).alias("id")).join(counted, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    kept = F.coalesce(component == F.col("id"), F.lit(True))
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), kept.alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.98."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
