"""Topic transports, table sinks, JSON-lines files, offset store and the ticket generator."""
