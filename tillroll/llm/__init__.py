"""Corpus preparation for language model training: filtering, scoring, tokenization and sharding.

The operators take a DataFrame with ``doc_id`` and ``text``, and share these conventions:

* Each row is a document. IDs are only labels and may be null or duplicated.
* Null text is treated as an empty string, and text is processed in full regardless of length.
* Other columns pass through. A column with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.

``jobs`` applies the operators to the tables in a data directory. The rest of the library does not
depend on them.
"""
