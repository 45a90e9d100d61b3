"""Preparing text for training language models: cleaning, de-duplication and mixing."""
