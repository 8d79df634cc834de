"""Customer, order and rent analytics on Spark."""

__version__ = "0.1.0"
