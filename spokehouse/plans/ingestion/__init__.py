"""Load each staged file into the raw layer once, adding lineage metadata to every row."""
