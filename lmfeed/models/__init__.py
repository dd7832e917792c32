"""Distributed model training on the prepared corpus or on run records."""
