"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` (an integer) and `text`, and returns one
row per input row, with all input columns plus the ones it adds. Added columns replace input columns of the same name.
Null text is treated as empty, null ids sort last, rows with the same id are separate documents, and empty input
produces empty output. Texts are always processed in full.
"""
