"""Operators: ``DataFrame -> DataFrame`` transforms that work on bounded tables and streams."""
