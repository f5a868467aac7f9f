"""DataFrame-to-DataFrame reports and transforms; no I/O."""
