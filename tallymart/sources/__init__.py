"""Readers and writers for delimited files, yearly files, databases, the warehouse and catalogs."""
