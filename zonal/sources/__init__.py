"""Readers of raw and stored tables, and writers of the published outputs."""
