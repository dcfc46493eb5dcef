"""Readers and writers for landed trip files, lookups and bucket listings."""
