"""Text preprocessing for language-model training: filtering, deduplication, mixing and tokenising.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
preserve the input columns, but overwrite any with the same name as an output column.
"""
