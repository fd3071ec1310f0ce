"""Readers and writers: declared-schema tables, CSV logs, ADF text, prediction files, policies."""
