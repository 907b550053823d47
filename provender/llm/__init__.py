"""Operators that prepare text, web pages and embeddings for model training.

Each module holds one operator over any DataFrame with the named columns;
``provender.llm.jobs`` applies them to whole tables of a folder.
"""
