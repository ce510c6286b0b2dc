"""Domain tables, each defined as a function from input DataFrames to an output DataFrame."""
