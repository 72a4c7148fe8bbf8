"""Readers and writers: raw text logs, CSV extracts and the reporting store."""
