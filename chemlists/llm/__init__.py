"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. The jobs in :mod:`.jobs` apply
them to stored tables; ``corpus_pipeline.py`` chains five of them.
"""
