"""DataFrame operators: cleaning, features, lookups, reports, warehouse merges and insights."""
