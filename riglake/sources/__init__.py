"""Readers for the input tables, folder trees, sample files and feed exports."""
