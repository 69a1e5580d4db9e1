"""Text corpus preparation for language model training.

Operators take a DataFrame of documents (``doc_id``, ``text``) or web pages (``page_id``, ``url``,
``html``). Unless documented otherwise, an operator ignores other columns, returns one row per
input row, including duplicates, and returns an empty result for empty input.
"""
