"""Readers of source tables (files, catalog, JDBC) and of share-folder listings."""
