"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and packing.

Unless documented otherwise, operators expect one row per document with an integer `doc_id` and a `text` column.
"""
