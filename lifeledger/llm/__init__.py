"""Training corpus preparation: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Those that
return documents pass other columns through, and output columns overwrite any with the same name.
"""
