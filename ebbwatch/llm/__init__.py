"""Text corpus preparation for language model training.

Document operators read the `doc_id` and `text` columns. Those that return documents preserve every
input column, regardless of its name. Nothing else in ebbwatch depends on this package.
"""
