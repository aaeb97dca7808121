"""Readers with declared schemas: raw feeds, topic logs, the class table."""
