"""Storage-agnostic operators that take DataFrames and configuration as input."""
