"""Prepare text corpora for language-model training: filtering, deduplication, mixing, packing.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. These
rules apply to all operators; each one documents any additional behavior.

- Null text is treated as an empty string, and texts are always processed in full.
- Reports have one row per input row, so an empty input produces an empty report.
- A null `doc_id` is treated like any other id. Rows with equal id and text get equal results.
- Other columns are ignored or passed through. Output columns overwrite inputs of the same name.
"""
