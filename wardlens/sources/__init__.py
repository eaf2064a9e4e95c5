"""Readers and writers: warehouse tables, feeds, catalog tables and JDBC."""
