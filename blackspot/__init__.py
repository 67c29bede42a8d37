"""Road-accident severity and regional risk analytics on stock Apache Spark."""

__version__ = "0.1.0"
