"""Load, clean and analyse a city's service requests with PySpark."""

__version__ = "0.1.0"
