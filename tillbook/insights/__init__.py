"""Additional analytics: reach, linked accounts, frequent itemsets, demand forecasting and return risk."""
