"""Readers and writers: delimited text, multi-line JSON and document collections."""
