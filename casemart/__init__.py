"""Issue-log analytics on Spark: transforms nested exports into a star schema and operational KPIs."""

__version__ = "0.1.0"
