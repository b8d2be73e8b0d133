"""Readers and writers for the event log, text files and stored tables."""
