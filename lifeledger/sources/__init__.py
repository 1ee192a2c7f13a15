"""Readers and writers for stored tables, the download folder and raw exports."""
