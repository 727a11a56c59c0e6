"""Data sources and sinks: the feed service, bronze, the warehouse and JDBC."""
