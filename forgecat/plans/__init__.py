"""Multi-step jobs: ingest, enrichment passes, enumeration, table set-up and
the published report. Each writes its result as a new snapshot below a
folder the caller names and returns it read back."""
