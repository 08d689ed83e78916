"""Jobs that reconstruct table state and history from change logs."""
