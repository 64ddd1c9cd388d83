"""Column functions: exact money sums and shares, tier and loyalty labels with
their translations, and text forms of typed values."""
