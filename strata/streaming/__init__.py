"""Structured Streaming versions of the ingest jobs: Bronze, Silver and Gold kept up to date from arriving files."""
