"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and ignore columns they do not use.
Null text is treated as empty. Ids may be null or duplicated; every input row gets its own result.
"""
