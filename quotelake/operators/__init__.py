"""DataFrame -> DataFrame operators: ingest, cleaning, merging, indicators, signals, quality."""
