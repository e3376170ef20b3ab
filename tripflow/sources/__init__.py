"""Declared schemas, trip and warehouse readers, and writers."""
