"""Readers and writers: table loads, JSONL landing files, the raw archive."""
