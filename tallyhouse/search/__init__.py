"""Keyword search over product names and a text corpus."""
