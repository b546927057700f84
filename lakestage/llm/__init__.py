"""Operators that turn a text corpus into training data for language models.

Input documents have a long `doc_id` and a string `text`. A word is a sequence of characters other
than space, tab, line feed, vertical tab, form feed and carriage return.
"""
