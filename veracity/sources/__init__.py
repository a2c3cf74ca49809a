"""Readers and writers: the input tables, the landing zone, and the silver and gold sinks."""
