"""Column-level functions: JSON key extraction and topic naming."""
