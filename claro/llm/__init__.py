"""Preparing text corpora for language-model training: tokens, filters, copies, secrets, packing and search.

Each module holds one operator on DataFrames and the job that applies it to a folder of tables. An operator never drops
a row for being null, empty, very long or repeated; what such a row yields is said in the operator's docstring.
"""
