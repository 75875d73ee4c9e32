"""Catalog tables created from raw files with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, rows: DataFrame, name: str, location: str, schema: str) -> DataFrame:
    """Create table ``name`` at ``location`` if absent, then overwrite its content with ``rows``.

    Columns are matched by position to ``schema``, as an insert into the table does.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION '{location}'")
    rows.write.insertInto(name, overwrite=True)
    return spark.table(name)
