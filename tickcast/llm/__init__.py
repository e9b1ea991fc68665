"""Operators for preparing text corpora: cleaning, de-duplication, classification and tokenizing of documents."""
