"""Data sources and storage: inputs, file listings and the warehouse."""
