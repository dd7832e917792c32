"""Column expressions for encoding, padding, masking and strict JSON parsing, plus SQL helpers."""
