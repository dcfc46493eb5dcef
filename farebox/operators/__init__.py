"""Relational building blocks reused across models."""
