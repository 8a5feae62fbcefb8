"""Readers, parsers and writers for the raw inputs of the analytics jobs."""
