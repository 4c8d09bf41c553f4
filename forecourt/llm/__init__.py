"""Text preprocessing for language model training: filtering, deduplication, search and packing.

Nothing else in the library imports this package. Its operators expect the following schemas and,
unless documented otherwise, ignore extra columns regardless of their names:

- documents: ``doc_id`` (long) and ``text``
- pages: ``page_id`` (long), ``url`` and ``html``
- vectors: ``vec_id`` (long) and ``embedding`` (numeric array)
"""
