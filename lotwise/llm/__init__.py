"""Text preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

The operators take a DataFrame of documents with `doc_id` and `text` columns. Some also read `lang` and `source`, and
whitening takes a vector column instead.
Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and texts are never truncated.
- A null id, language or source is treated as a regular value. Ids need not be unique.
- Empty input produces empty output.
- Extra columns never affect the result, regardless of their names. When an operator adds columns to its input,
  a new column replaces an existing column of the same name.

Intermediate results are written under `spark.checkpoint.dir`, so every job tolerates executor loss.
"""
