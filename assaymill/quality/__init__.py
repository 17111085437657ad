"""Data quality: check types, the warehouse check suite, and diagnostic queries."""
