"""Data sources and sinks: export files, the warehouse and shared scratch storage."""
