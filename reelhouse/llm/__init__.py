"""Preparing text corpora for training language models.

Every operator takes a DataFrame of documents and works on whole texts and
all rows.  The registered jobs are in ``jobs``; the operators themselves take
column names and parameters and can be used on any table.
"""
