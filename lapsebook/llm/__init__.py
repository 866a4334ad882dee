"""Operators that turn a crawl or a table of documents into training data for language models.

Inputs have ``doc_id`` (an integer) and ``text``, or ``page_id``, ``url`` and ``html``. Each operator
documents how it handles null, empty and duplicate values. The following apply to all operators:

- Each text is processed in full. A task needs memory for a few megabytes of text or for its longest
  text, whichever is larger.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Operators that filter or rewrite
  rows pass them through unchanged; operators that add columns overwrite those of the same name.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor
  failures.

The rest of the library does not import this package.
"""
