"""DataFrame -> DataFrame operators: feeds, enrichment, features, summaries, lookups."""
