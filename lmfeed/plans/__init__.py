"""End-to-end jobs: each reads its input, applies operators and writes the result."""
