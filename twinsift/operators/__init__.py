"""Domain-agnostic DataFrame operators for similarity search, clustering and change data capture."""
