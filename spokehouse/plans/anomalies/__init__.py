"""Anomaly detection for rides and accounts: individual detectors, a combined risk score, rings and hotspots."""
