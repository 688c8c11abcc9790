"""Operators that turn raw text into training data for language models.

Each operator takes a DataFrame and the names of its input columns, and returns the same rows with
output columns added. All operators follow these rules:

- An output column overwrites an input column of the same name. All other columns pass through,
  regardless of name.
- Each row is treated as a separate document, even if IDs are null or rows are duplicated.
- Empty input produces an empty result with the usual schema.

``queries`` applies the operators to the tables in a corpus directory.
"""
