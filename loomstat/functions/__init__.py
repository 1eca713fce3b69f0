"""Column-level functions: request canonical form and hash, catalogue parsing helpers."""
