"""Data sources and storage: landed files, the warehouse and scratch space."""
