"""Column expressions: calendar parts, ids, ordinals."""
