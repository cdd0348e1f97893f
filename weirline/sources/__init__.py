"""Record sources and sinks: tables, topics, journals and brokers."""
