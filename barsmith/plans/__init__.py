"""Jobs that persist tables: ingest, staging, mart, report, landed-file replay and catch-up."""
