"""Streaming front ends: batch files and notice logs arriving over time."""
