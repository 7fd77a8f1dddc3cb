"""Domain plans: silver and gold datasets, quality checks, reports and
analyses, each a function from DataFrames to a DataFrame."""
