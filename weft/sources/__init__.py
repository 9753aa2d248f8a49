"""Readers and writers: tables, delimited text, upload folders and models."""
