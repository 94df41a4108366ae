"""Readers and writers: input tables, files, topics and the tables that jobs maintain."""
