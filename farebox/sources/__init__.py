"""Input readers, schemas and result writers."""
