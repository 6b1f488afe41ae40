"""Readers and writers for extract files and product outputs."""
