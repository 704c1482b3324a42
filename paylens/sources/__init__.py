"""Readers and writers: declared-schema table scans, CSV, JDBC and price documents."""
