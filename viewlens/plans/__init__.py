"""End-to-end jobs: each takes (spark, folder of input tables) and returns a DataFrame."""
