"""Readers for tables and raw input files, and helpers for accessing shared storage."""
