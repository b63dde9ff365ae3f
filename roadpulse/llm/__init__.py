"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes any DataFrame with a document id and a text column,
works on whole texts in every row, and runs as DataFrame operations plus
Arrow-batched functions. The modules do not depend on each other except for
:mod:`roadpulse.llm.common`, and nothing outside this package imports it.
"""
