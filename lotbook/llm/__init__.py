"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and ignore other columns.
Reports return `doc_id` plus their own output columns; filters return the retained rows with all input columns.
Extra input columns therefore never cause name collisions. Unless an operator documents otherwise:

* null text is treated as empty, and text is never truncated;
* `doc_id` may be null or duplicated, and each row is treated as a separate document;
* empty input produces an empty result with the usual schema.
"""
