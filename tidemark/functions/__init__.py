"""Column functions: JSON (Variant) access, temporal rendering, type mapping."""
