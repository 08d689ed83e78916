"""Jobs that inspect broker messages."""
