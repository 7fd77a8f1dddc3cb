"""Corpus operators for preparing language-model training data.

Each module holds one operator with its own DataFrame interface;
``alfaflow.llm.jobs`` applies them to whole tables.
"""
