"""End-to-end jobs that chain operators, sources and sinks."""
