"""Forecourt: price analytics for used-vehicle listings on Apache Spark."""

__version__ = "0.1.0"
