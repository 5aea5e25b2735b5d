"""Triggered streams: each run processes the data that arrived since the last run, writes it exactly once and stops."""
