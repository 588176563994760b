"""Preparing text corpora for language-model training: cleaning, filtering, joining near copies and packing."""
