"""DataFrame-in, DataFrame-out operators over the catalog and checkpoint."""
