"""Data sources and sinks: brokers, archives, databases, the schema registry and lake tables."""
