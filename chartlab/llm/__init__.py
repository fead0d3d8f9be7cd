"""Operators for preparing text corpora: near-duplicate and repeated-passage removal, quality
and language models, license and secret scans, benchmark decontamination, and source mixing.

Every operator takes a DataFrame and the names of its id and text columns, selects just those,
and returns its own columns, so other columns of the input may have any name. Words are runs
of anything but ASCII white space unless an operator says otherwise.
"""
