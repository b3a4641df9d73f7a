"""Column expressions for exact monetary arithmetic, periods, seeded random values and text."""
