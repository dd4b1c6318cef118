"""Readers and writers: landed tables, landed trip CSV text, zone files, layer tables, JDBC."""
