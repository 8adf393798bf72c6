"""Text preprocessing for language-model training: filtering, deduplication, redaction, formatting and tokenization.

Operators take a table of documents with an integer `doc_id` and a string `text`. There are two kinds:

* Row operators add columns to each row independently. They preserve null and duplicate ids and all other columns,
  except that an output column overwrites an input column of the same name.
* Corpus operators compare or order documents, and return one row per `doc_id` with only their output columns. They
  read their input through `tables.deduplicate_documents`, which handles null and duplicate ids.

All operators treat null text as an empty string and return an empty result for empty input. Texts of any length are
processed without truncation, using memory proportional to the longest one.
"""
