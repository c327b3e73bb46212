"""Incremental table updates between refreshes, from header files and item change records."""
