"""Operators that turn crawled pages and raw text into training data for language models.

Nothing else in the library depends on this package. All operators follow the same conventions:

- They read only the columns they name, so other columns may have any name. Filters pass those through unchanged.
- They process texts without truncation and treat null text as empty.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""
