"""The validated layer: one cleaned, typed row per id, with its data quality status."""
