"""Column expressions: keys and hashes, price parsing, text, geo, rates, pages."""
