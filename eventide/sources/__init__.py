"""Declared schemas, table readers and writers, JSON documents and snapshot folders."""
