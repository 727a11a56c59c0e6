"""Spark platform that loads paginated film and series feeds into bronze, silver and marts."""

__version__ = "0.1.0"
