"""Training-data preparation: deduplication, decontamination, filtering, tokenizing and web archives.

Operators return the columns of their input and add some. An input column with the name of an added one is replaced.
"""
