"""Preparing web text as training data for language models.

Each module holds one operation on a table of documents or pages, as a
function from DataFrame to DataFrame; ``queries`` applies them to the tables
of a source folder.
"""
