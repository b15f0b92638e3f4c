"""Column -> Column building blocks: decoding, classes, projection, names."""
