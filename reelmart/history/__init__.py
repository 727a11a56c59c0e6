"""Catalogue history derived from the daily snapshots.

Records are first deduplicated to one row per title and day, so a title's window partition is
bounded by the number of days, regardless of how many duplicates were ingested.
"""
