"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, works on whole texts, and gives
null or empty texts a defined result. Intermediate tables go to the shared
folder named by ``spark.checkpoint.dir``.
"""
