"""Distributed operators: exact medians, spatial joins, scoring and rankings."""
