"""Operators that turn crawled pages and documents into training data for language models.

Document rows have ``doc_id`` and ``text`` columns. Page rows have ``page_id``, ``url`` and
``html`` columns. Nothing else in the library imports this package.
"""
