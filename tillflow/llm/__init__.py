"""Text preprocessing operators for language model training.

Each takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Every row is a document, including duplicate rows and rows with null or duplicate IDs.
- Null text is treated as an empty string, and text is never truncated.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the usual output schema.
"""
