"""Operations on text collections for language-model training data.

Each module holds one operation over a documents table (``doc_id``, ``text``,
``source``, ...); :mod:`trifold.llm.jobs` runs them on a folder of tables.
Columns an operation does not need are ignored, so extra columns never clash.
Unless a function says otherwise a null text counts as an empty one, and rows
without a ``doc_id`` are left out of results that are keyed by it.
"""
