"""Prepare a text corpus for language-model training: filter, deduplicate, decontaminate, mix and encode.

Each operator has its own module, and ``queries`` applies them to a data directory. Operators read only the columns
they reference, so other columns can have any name. Nothing else in the library imports this package.
"""
