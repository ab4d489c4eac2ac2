"""Text preprocessing for language-model training: filtering, deduplication, formatting and mixing.

Nothing else in the library imports this subpackage. Its operators read the ``doc_id`` and ``text``
columns. Operators that evaluate each document independently pass all other columns through,
overwriting any that share a name with an output column.
"""
