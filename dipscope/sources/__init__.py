"""Readers and writers: CSV deliveries and exports, text, and stored Parquet tables."""
