"""The curated layer: a star schema of rentals, riders, bikes and stations that each run merges into, plus an audit log."""
