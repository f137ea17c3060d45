"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with a ``text`` column and, where rows must be
identified, an integer ``doc_id``. All operators follow these conventions; see their docstrings for
details:

* Null text is treated as an empty string. Texts are never truncated.
* Every row gets its own result, including duplicate rows and rows with a null id.
* Other columns pass through. A result column overwrites an input column of the same name.
* Empty input produces an empty result with the usual schema.

Words, lines and shingles are compared by 64-bit hashes, and full texts by 128-bit hashes. To bound
task memory, the operators cap the Arrow batch size unless the session already sets a limit.
"""
