"""Click ingestion with a fallback store, replay and change data capture on Apache Spark."""

__version__ = "0.1.0"
