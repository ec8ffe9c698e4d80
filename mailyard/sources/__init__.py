"""Sources: mail directory trees, mbox archives and stored mail tables."""
