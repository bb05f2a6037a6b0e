"""Preparation of training text: filtering, deduplication, tokenisation and scoring of documents."""
