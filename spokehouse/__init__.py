"""A Spark warehouse for docked cycle hire that builds validated tables, a star schema and KPIs from staged files."""

__version__ = "0.1.0"
