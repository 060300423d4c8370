"""Operators that prepare text corpora for training language models.

Each module holds one operator and, where its result is used as a job of its
own, a function taking ``(spark, folder)`` that applies it to the tables of a
folder. Every operator accepts nulls in any column, empty and very long texts,
repeated rows and empty tables; its docstring says what comes out.
"""
