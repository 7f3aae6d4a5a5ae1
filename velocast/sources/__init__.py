"""Readers and writers for landed data and for the tables the jobs store."""
