"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenisation and packing.

Operators take a DataFrame of documents with a `text` column and, if they compare or split documents, an integer
`doc_id`. Most scan their input more than once, so it should be a materialised table. Unless documented otherwise,
all operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows are preserved and get identical results. Rows with a duplicate or null `doc_id`
  are still evaluated on their own text.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored. An input column with the same name as an output column is overwritten.
"""

from wickline.session import register_pickle_by_value

register_pickle_by_value(__name__)
