"""Readers and writers: tables, text lines, CSV, staged files and shards."""
