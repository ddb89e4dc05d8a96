"""Readers for the shop and ad tables, files and messages; writers for sinks."""
