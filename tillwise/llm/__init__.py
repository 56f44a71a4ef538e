"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

Operators read ``doc_id`` and ``text`` and ignore other columns, regardless of name; filters return all input columns
unchanged. Empty input produces an empty result with the usual schema. Each operator's docstring describes how it
handles nulls, ties and duplicate rows. Intermediate results are written to ``spark.checkpoint.dir``.
"""
