"""Table operators: each takes and returns a DataFrame and runs as Spark SQL."""
