"""Low-cost approximations with known error bounds: sketches, Bloom filters and samples."""
