"""Structured Streaming operators, sinks and jobs for the sensor topic."""
