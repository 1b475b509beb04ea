"""Scans and sinks: typed reads of the stored tables, decoders of the two
JSON feeds, snapshot commits and the published outputs."""
