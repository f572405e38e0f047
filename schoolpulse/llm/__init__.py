"""Preparing web text as training data for language models.

Each module holds one operator on DataFrames: near and exact repeats, personal data, url
and language filters, licence notices, benchmark contamination, text quality and
tokenisation. :mod:`schoolpulse.llm.reports` applies them to whole tables in a folder.
Nothing else in the library depends on this subpackage.
"""
