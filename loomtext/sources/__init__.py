"""Readers and writers: CSV corpora, review workbooks, vocabularies, label lists, checkpoints."""
