"""Models trained on historical shop and warehouse data."""
