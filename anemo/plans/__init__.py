"""The jobs: each is a function of (spark, data_dir) that returns a DataFrame."""
