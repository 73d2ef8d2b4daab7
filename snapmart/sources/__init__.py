"""Readers and writers: raw snapshots, CSV, JDBC and the versioned table store."""
