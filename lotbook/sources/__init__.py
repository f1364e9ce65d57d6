"""Data sources and sinks: input tables, provider responses, landed files and the warehouse."""
