"""Source readers for stored tables, CSV files, zip archives and queue messages."""
