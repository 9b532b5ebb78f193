"""Reports on transactions and their features. Each takes DataFrames and returns a DataFrame."""
