"""Domain-agnostic DataFrame operators that take keys, sort orders and rules as arguments."""
