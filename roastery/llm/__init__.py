"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface; :mod:`roastery.llm.jobs` applies
them to the stored ``documents``, ``embeddings`` and ``conversations`` tables.
"""
