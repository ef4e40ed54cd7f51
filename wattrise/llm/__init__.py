"""Operations for building language-model training data from document corpora.

Each module holds one operation that takes and returns DataFrames; ``queries``
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""
