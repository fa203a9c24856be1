"""Preparation of training text: filters, near-duplicate removal, mixing, tokenisation and search.

Every module here works on its own. Nothing else in the library imports them.
"""
