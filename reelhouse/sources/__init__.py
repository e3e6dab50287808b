"""Readers and writers: catalogue tables, seed CSV, landing area, versioned tables."""
