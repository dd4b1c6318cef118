"""DataFrame -> DataFrame operators: quality, enrichment, reports, ranking, diagnostics."""
