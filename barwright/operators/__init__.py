"""DataFrame transformations for ingestion, and skew-safe operators shared by all jobs."""
