"""Preparation of text corpora for language-model training: scoring, mixing, archives,
near-duplicates, licenses, personal data, main text, language and benchmark leaks."""
