"""Approximate aggregations using mergeable sketches, for low-cost monitoring at any scale."""
