"""Readers and writers: tables, text, Avro corpus, SequenceFile, JDBC, catalog and keyed tables."""
