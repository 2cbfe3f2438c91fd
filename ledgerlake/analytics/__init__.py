"""Reports on clients, accounts, payments and revenue, computed from the cleaned tables."""
