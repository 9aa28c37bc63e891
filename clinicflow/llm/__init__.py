"""Operations on text corpora for language-model training data.

Every module holds one operation with its own general interface; ``jobs`` applies each to the
standard tables. Operators read only the columns they are told to use, so other columns of the
input, whatever their names, never clash with their own.
"""
