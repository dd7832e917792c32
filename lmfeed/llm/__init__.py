"""Raw text corpus curation: filtering, deduplication, redaction, mixing and packing.

Document operators take a DataFrame with ``doc_id bigint`` and ``text string``. Nothing else in
``lmfeed`` depends on this subpackage.
"""
