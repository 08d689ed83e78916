"""Jobs that publish changes as messages and ingest those messages into the lake."""
