"""Column expressions: object keys, text clean-up and notification parsing."""
