"""Flight-operations events on Spark: landing, validation, loading, auditing and reporting."""

__version__ = "0.1.0"
