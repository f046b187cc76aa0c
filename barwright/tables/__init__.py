"""Output tables written by jobs."""
