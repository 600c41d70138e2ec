"""Data quality: raw data profiling, validation failure reports, and additional checks beyond validation."""
