"""Preparation of training corpora for language models: filtering, deduplication, decontamination and packing."""
