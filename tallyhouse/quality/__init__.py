"""Data quality checks and repairs for exports and the stored model."""
