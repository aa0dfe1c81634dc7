"""Storage: the layered warehouse, its tables and shared scratch space."""
