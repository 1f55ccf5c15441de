"""Dataset-agnostic operators that take a DataFrame and column names."""
