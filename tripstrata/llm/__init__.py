"""Text corpus preparation for LLM training: filtering, deduplication, redaction and packing.

Document operators take a DataFrame with a ``text`` column and, where a row identifier is needed, a
``doc_id``. Operators named ``with_...`` preserve all rows and columns and add their own columns,
overwriting any with the same name. Null text is treated as empty unless documented otherwise,
invalid UTF-8 bytes are decoded as U+FFFD, and empty input produces an empty result.
"""
