"""Data quality checks and audits for every layer: requests, pages, records and silver tables."""
