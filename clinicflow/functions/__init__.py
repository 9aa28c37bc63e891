"""Column-level transforms; every function returns a Spark ``Column`` or a DataFrame."""
