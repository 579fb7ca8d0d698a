"""Readers and writers: captured tables, raw feed messages, wire frames, logs and history files."""
