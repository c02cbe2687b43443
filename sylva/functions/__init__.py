"""Column-level building blocks: feature layout, hashing, vector arithmetic."""
