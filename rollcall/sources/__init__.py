"""Data sources and sinks: tables, folders, id lists and the profile service."""
