"""Operators for preparing language-model training text: filtering, deduplication,
decontamination, secret scans, mixing, token counts and token files.

Every operator takes and returns DataFrames and reads only the columns named in its
arguments, so other columns, whatever their names, do not disturb it. ``jobs`` applies
the operators to the ``documents`` table of a data folder.
"""
