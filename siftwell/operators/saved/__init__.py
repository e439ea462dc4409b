"""Evaluate a table of saved searches in a single batch run.

The searches remain in a DataFrame and are equi-joined to the documents on a key that every match must share with its
search: a term, a prefix, a value bucket, a grid cell or a document key. The documents are therefore scanned a fixed
number of times regardless of the number of searches, and only candidate pairs are checked. Searches written in the
search syntax have no such join key; see `raw`.
"""
