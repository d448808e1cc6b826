"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text`` and any further
columns) and the job that applies it to a stored table.  Nothing else in gridframe imports
this subpackage.
"""
