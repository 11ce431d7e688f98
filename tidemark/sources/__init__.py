"""Readers: tables, broker topics, text files, queues and key-value polls."""
