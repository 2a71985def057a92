"""Reports on Bronze, fact and history tables. Each report takes DataFrames and returns a DataFrame."""
