"""Operations on text corpora for preparing language-model training data.

The operators take and return DataFrames (or columns) and keep to tables with
a text column; :mod:`netkeep.llm.queries` applies each of them to the
``documents`` table with production parameters.
"""
