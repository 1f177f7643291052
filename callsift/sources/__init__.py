"""Readers and writers: input tables, file trees, model exports and job outputs."""
