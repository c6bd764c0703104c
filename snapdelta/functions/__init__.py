"""Column expressions: key functions, transforms, row hashes, tags and CSV fields."""
