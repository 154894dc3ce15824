"""Preparing text corpora for language-model training: cleaning, deduplication, mixing,
tokenization and sharding of a ``documents`` table (doc_id, text, lang, source, n_chars)."""
