"""Reconciliation jobs: single-window runs, backfills, and stricter or relaxed variants."""
