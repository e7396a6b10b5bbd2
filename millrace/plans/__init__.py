"""Plans: whole jobs composed from sources, operators and sinks."""
