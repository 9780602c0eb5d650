"""Prepare text corpora for training language models: extract, filter, deduplicate, anonymise, mix and tokenise.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise, null text is treated
as an empty string, duplicate rows get no special handling, empty input produces empty output, and an added column
overwrites any input column of the same name.
"""
