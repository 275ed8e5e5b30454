"""Prepare text corpora and embeddings for language model training.

Operators are DataFrame-to-DataFrame transformations. Text operators read ``doc_id`` and ``text``; vector
operators read ``vec_id`` and ``embedding``. An output column overwrites any input column with the same name, and
all other input columns pass through unchanged regardless of their names. Intermediate results are materialised as
Parquet in the session's shared checkpoint directory, so losing an executor only requires retrying its running tasks.
"""
