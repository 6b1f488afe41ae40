"""Preparing text corpora for training language models.

Every operator takes a ``documents`` DataFrame with at least the columns ``doc_id`` and ``text``
and returns a DataFrame. ``jobs`` applies them to a folder of tables. Nothing else in the library
imports this package.

Rules that hold for all operators: a null text counts as an empty one unless the operator says
otherwise; columns other than the ones an operator names are ignored, whatever they are called;
an empty table gives an empty result; rows that repeat a ``doc_id`` each get their own result row.
"""
