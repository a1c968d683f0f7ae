"""DataFrame-to-DataFrame operators: filters, dictionaries, enrichment,
costs, timelines, screening and summaries."""
