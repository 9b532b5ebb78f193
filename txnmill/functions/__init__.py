"""Column expressions composed of Spark's built-in functions. None of them triggers a Spark job."""
