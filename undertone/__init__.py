"""Rank videos by engagement and comment quality using Apache Spark."""

__version__ = "0.1.0"
