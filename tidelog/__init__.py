"""Windowed counts, event history and latest-value tables over keyed logs, on Apache Spark."""

__version__ = "0.1.0"
