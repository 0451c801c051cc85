"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with a ``text`` column, plus ``doc_id`` if it needs to identify documents.
It returns the input rows with annotation columns added. All operators follow the same contract:

- Each input row produces one output row, including duplicates and rows with a null id. Empty input gives empty output.
- Null text is treated as an empty string. Texts are not chunked, so the longest must fit in a task's memory.
- Other columns pass through unchanged. An input column with the same name as an annotation is overwritten.
"""
