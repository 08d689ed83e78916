"""Jobs that maintain tables from change streams. A job resumes where it left off when rerun with the same ``out``."""
