"""Readers for the shop tables and the warehouse report's source formats."""
