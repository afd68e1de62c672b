"""The jobs: each function takes DataFrames (or a SparkSession and paths) and returns a DataFrame."""
