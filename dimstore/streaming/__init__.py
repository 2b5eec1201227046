"""Structured Streaming jobs: continuous landing, fact upserts, customer history and daily revenue."""
