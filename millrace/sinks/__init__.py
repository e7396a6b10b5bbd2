"""Sinks: versioned tables, text and JSON exports, topics."""
