"""Readers and writers for source files, the vehicle list and the warehouse."""
