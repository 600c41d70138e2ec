"""Business metrics: headline KPIs, their trends, and spend and revenue reports."""
