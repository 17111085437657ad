"""Data ingestion and storage: feeds, landing, tables and scratch space."""
