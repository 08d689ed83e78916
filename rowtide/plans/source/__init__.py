"""Jobs that load, validate and sample the source tables."""
