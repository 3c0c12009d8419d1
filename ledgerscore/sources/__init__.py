"""Readers and writers for input tables, JSON files, model folders and versioned output tables."""
