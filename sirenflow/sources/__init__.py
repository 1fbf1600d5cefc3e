"""Declared schemas, table readers and the file, database and broker connectors."""
