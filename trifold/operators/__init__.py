"""General DataFrame operators: ranking, size-checked joins, itemsets, clustering, sketches."""
