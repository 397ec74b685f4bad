"""Operators that prepare text corpora for training language models.

They operate on documents: rows with an integer `doc_id` and a string `text`. Words are delimited by ASCII
whitespace, and null text is treated as empty. Operators named `with_...` add columns to their input, replacing
any with the same name; the others read only the columns they name and ignore any extra columns.
"""
