"""Readers and writers for typed tables, CSV directories, versioned tables and digit images."""
