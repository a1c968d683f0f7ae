"""Readers and writers: stored tables, claim files, code files, JSON export."""
