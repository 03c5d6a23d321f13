"""Readers for the service's tables, files and the intake stream."""
