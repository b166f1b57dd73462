"""Turning text into vectors, and comparing and clustering points `(id bigint, features array<float>)`."""
