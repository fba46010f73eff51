"""Entropy-based anomaly detection for network traffic, on Apache Spark."""

__version__ = "0.1.0"
