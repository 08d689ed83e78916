"""Column expressions for message framing, Avro records, timestamps and seeded random values."""
