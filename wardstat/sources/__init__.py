"""Readers for landed inputs, document and page parsers, sinks and catalog."""
