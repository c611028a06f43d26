"""Incremental cleaning of raw trips as they arrive, with running aggregates and anomaly alerts."""
