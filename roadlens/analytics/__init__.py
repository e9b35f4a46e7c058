"""Crash risk analyses. Unlike the published views, these deduplicate days and crashes before counting."""
