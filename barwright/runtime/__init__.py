"""Shared runtime utilities for session configuration, scratch storage, sizing and reporting."""
