"""Readers and writers for input tables, raw CSV exports, saved models and job outputs."""
