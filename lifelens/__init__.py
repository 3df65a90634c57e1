"""Insurance customer analytics on Spark: operators, sources and business analyses."""

__version__ = "0.1.0"
