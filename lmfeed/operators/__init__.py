"""DataFrame transformations and reports. Nothing in this package writes an output table."""
