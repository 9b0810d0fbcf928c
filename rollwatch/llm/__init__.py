"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- every row is a document, including duplicate rows and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- extra columns, regardless of name, are ignored by reports and preserved by filters.

Nothing else in the library depends on this package.
"""
