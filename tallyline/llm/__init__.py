"""Operators that prepare a document corpus for language-model training.

Each module holds one operator on a table ``documents`` (``doc_id, text`` and
any further columns) and a ready-made query of ``(spark, tables_dir)``.
"""
