"""Change data capture on Spark: publish row changes, ingest them into a data lake and query their history."""

__version__ = "0.1.0"
