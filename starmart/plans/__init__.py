"""End-to-end batch jobs that read, validate, write and publish data."""
