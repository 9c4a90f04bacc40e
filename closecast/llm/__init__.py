"""Operators that prepare a text corpus for language model training. The rest of closecast does not import them.

Text operators read ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented. Vector operators read
``vec_id``, ``embedding`` and ``label``. Searches return ranked rows per query. All operators follow these conventions:

- Reports return one row per input row. Filters preserve the input schema, regardless of column names.
- Null text is treated as an empty string, and text is never truncated.
- "Earlier" means a smaller ``doc_id``. A null ``doc_id`` sorts last.
- Empty input produces an empty result with the usual schema.
"""
