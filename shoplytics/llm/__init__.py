"""Operators for preparing text corpora: cleaning, deduplication, decontamination and packing."""
