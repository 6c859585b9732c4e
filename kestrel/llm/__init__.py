"""Operators for preparing training text: each module is one operator and its query."""
