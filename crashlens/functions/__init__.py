"""Column expressions: parsing, labels, calendar parts, geometry and seeded hashing."""
