"""Operational reports for field teams: bikes that need maintenance, and stations that run empty or full."""
