"""Market basket analysis: basket statistics, article pairs, clusters and frequent itemsets."""
