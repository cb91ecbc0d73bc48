"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and search.

Operators expect the schema `(doc_id bigint, text string, ...)` and may scan their input more than once, so pass a
materialized table rather than an expensive query plan. Nothing else in the library depends on this package.
"""
