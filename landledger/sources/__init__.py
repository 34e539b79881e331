"""Readers and writers: table folders, manifests, fixed-width and CSV lines, JDBC, versioned tables."""
