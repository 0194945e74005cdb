"""Operational reports: runs, loads, feeds, source profiles and failure risk."""
