"""Sources: topics, text files, JSON document folders and stored tables."""
