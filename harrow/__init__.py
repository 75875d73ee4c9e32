"""harrow: Spark DataFrame operators for market series, text, logs and grouped tables.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and is built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the whole job.

Layout:

- ``harrow.functions``  column expressions (tokenizers, term extraction, CSV line checks,
  log stamps, money flow, row keys)
- ``harrow.operators``  DataFrame -> DataFrame operators (series windows, text counts,
  joins, Bloom filters, grouped tables, output layout)
- ``harrow.sources``    readers and writers (text, small files, Avro corpus, SequenceFile,
  JDBC, catalog tables, keyed tables, routed and sharded sinks)
- ``harrow.streaming``  Structured Streaming versions of the ingest and count jobs
- ``harrow.plans``      the named jobs, each a function of ``(spark, tables_dir)``, and
  standalone jobs that take input and output locations
"""

__version__ = "0.1.0"
