"""Readers and writers: warehouse tables, CSV files, workbooks, JSON and JDBC."""
