"""A bronze, silver and gold data lake for a brewery directory, built on PySpark."""

__version__ = "0.2.0"
