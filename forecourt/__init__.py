"""Sales analytics for a vehicle dealer network, on Apache Spark."""

__version__ = "0.1.0"
