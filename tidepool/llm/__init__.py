"""Operators for preparing language-model training text: archives, extraction, quality,
deduplication, decontamination, tokenisation and chat rendering."""
