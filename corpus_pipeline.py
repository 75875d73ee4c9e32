"""From raw documents to packed training sequences, one stage after the other.

Each stage takes what the one before it kept, as (spark, docs, tables_dir), and returns a
DataFrame; ``run`` writes every result as Parquet and reads it again for the next stage.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm import linedup, mixing, neardup, packing, quality
from harrow.llm.common import spare, stored
from harrow.llm.tokens import vocabulary
from harrow.sources.files import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = spare(docs, "quality")
    return quality.judge(docs).where(F.col(verdict)["kept"]).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those left without a word go."""
    lines = linedup.drop_repeated_lines(docs)
    removed = spare(docs, "removed_lines")
    left = lines.where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.char_length("text")))
    return left.select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = neardup.near_duplicates(docs)
    others = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix of as much good text from every source reads them: junk and toxic ones go."""
    labels = mixing.label_domains(read_table(spark, tables_dir, "labels"))
    rated = mixing.mix(docs, labels, mixing.TRAINING_MIX, source="source", whole=True).where("copies > 0")
    return rated.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences of 2048."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate dedup", one_of_each),
    ("mixing to target weights", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
