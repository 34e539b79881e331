"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder. Operators read only the columns
they are given by name, so further columns of any name never interfere.
"""
