"""Text preprocessing for language model training: deduplication, filtering, decontamination and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore its other columns. Unless documented
otherwise, each input row produces one output row, null text is treated as empty, invalid UTF-8 bytes are decoded as
U+FFFD, and empty input produces an empty result. Nothing else in the library depends on this package.
"""
