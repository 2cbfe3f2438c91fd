"""Column expressions for parsing, money, UTC time and seeded random values, using only built-in Spark functions."""
