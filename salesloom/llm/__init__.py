"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with the columns `doc_id` and `text`, and ignore any other
columns unless documented otherwise. Nothing else in the library depends on this package.
"""
