"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take a DataFrame and the names of their input columns. Those that annotate rows preserve
all other columns; an output column overwrites any input column with the same name.
"""
