"""Seeded synthetic source data of any size for load tests, either clean or with the defects of the real sources."""
