"""Preparing text, chats, pages and vectors as training data for language models."""
