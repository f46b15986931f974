"""Input readers, declared schemas and table storage."""
