"""Declared schemas and readers/writers for landed inputs and stored tables."""
