"""Idempotent writers: topic tables, changelogs, quarantine tables and saved positions."""
