"""Column expressions that use only Spark built-in functions and never raise on invalid input."""
