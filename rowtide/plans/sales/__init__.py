"""Sales reporting and machine learning jobs."""
