"""DataFrame operators: parsing, aggregation, enrichment and data-quality jobs."""
