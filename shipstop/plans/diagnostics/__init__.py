"""Diagnostics that explain reconciliation outcomes and identify missed conflicts."""
