"""Manifest entries, load plans, watermarks, the run ledger and sync jobs."""
