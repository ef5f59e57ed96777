"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- Null or duplicate ``doc_id`` values pass through, and duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that add columns preserve the existing ones,
  overwriting any with the same name as an added column.

Nothing outside this package depends on it.
"""
