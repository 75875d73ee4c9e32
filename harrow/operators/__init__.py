"""DataFrame operators: series windows, text counts, TF-IDF, logs, joins, Bloom filters, tables, layout, ingest."""
