"""Readers and writers for raw tables, CSV files, provider deliveries and versioned tables."""
