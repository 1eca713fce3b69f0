"""DataFrame-to-DataFrame operators: documents, statistics, lookups, table maintenance."""
