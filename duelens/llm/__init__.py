"""Operators of a training-data pipeline: filtering, deduplicating, mixing and packing text."""
