"""Operators for preparing language-model training data: scoring, filtering, de-duplicating,
mixing and encoding documents, and reading and writing web archives.

Each module holds one operator; ``queries`` applies them to the tables of a folder. Texts are
handled whole. A null text counts as an empty one unless an operator's docstring says otherwise.
"""
