"""Operators for preparing text corpora: deduplication, filtering, redaction and tokenization.

Each module holds one operator with a general interface, plus a thin query function of
(spark, tables_dir) that applies it to a whole stored table. Nothing else in the library
imports this subpackage.
"""
