"""Crawl, load, audit and analyse match recordings from a 5v5 shooter on Spark."""

__version__ = "0.2.0"
