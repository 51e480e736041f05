"""Readers and writers: landed tables, CSV exports, file fingerprints and catalog snapshots."""
