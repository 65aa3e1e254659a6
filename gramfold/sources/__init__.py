"""Readers and writers for tables, text files, SequenceFiles and their line formats."""
