"""Readers for landed data. An unreadable source raises an error rather than appearing empty."""
