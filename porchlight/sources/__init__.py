"""Readers and writers for extract files, rate files, boundary layers and stored tables."""
