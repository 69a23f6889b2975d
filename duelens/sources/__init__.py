"""Readers and writers: delivered tables, batch files, JSON records, JDBC."""
