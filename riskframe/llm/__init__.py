"""Preparing text corpora for training language models: cleaning, de-duplication, sharding, mixing, packing."""
