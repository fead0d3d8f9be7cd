"""Column expressions: artist-credit cleaning, key folding, number parsing and labels."""
