"""Readers and writers for raw tables, CSV feeds, spreadsheets and storage zones."""
