"""Operators that turn raw documents into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and handle edge cases consistently:

* Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Texts are never truncated on read.
* A document is identified by its (id, text) pair, so null or duplicate ids cause no data loss.
* Empty input produces an empty result with the usual schema.
* Reports ignore extra columns, and filters pass them through unchanged, regardless of their names.

Each operator documents how it handles duplicate rows and ties. The manifest, which hashes rows without modifying them,
and the web page and embedding operators document their own rules in full.
"""
