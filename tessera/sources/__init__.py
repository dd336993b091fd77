"""Readers with declared schemas, raw-format parsers and writers."""
