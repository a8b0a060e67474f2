"""Operators that turn web pages and documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html``. Nothing else in the library depends on this package.
"""
