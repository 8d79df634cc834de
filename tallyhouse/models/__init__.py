"""Tree models built on Spark ML, each saved with its feature preprocessing."""
