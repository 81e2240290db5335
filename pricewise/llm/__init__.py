"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ...) or a ``pages`` table; :mod:`pricewise.llm.queries` applies them
to the tables of a folder.
"""
