"""Readers and writers for feeds, topics, tables and line files."""
