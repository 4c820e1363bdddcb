"""Column expressions: time, numbers, price levels and the Avro wire format."""
