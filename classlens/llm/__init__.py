"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to a folder of tables. The rest of the library does
not depend on this subpackage.
"""
