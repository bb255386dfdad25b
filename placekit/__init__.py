"""Clean, code and link facility records and yearly statistics by location with Spark."""

__version__ = "0.2.0"
