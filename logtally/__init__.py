"""Counters, upsert tables, balances and enrichment over keyed record logs, on Spark."""

__version__ = "0.2.0"
