"""Text corpus preprocessing for language-model training.

====================  ==========================================================================
module                purpose
====================  ==========================================================================
``quality``           score documents by their text and their site's reputation
``url_filter``        allow or block pages by host and path rules
``licenses``          detect and verify licence notices
``jaccard``           cluster near-duplicate documents by Jaccard similarity of word shingles
``embedding_dedup``   cluster near-duplicate vectors by cosine similarity
``repeats``           remove long duplicated passages
``decontamination``   detect passages that overlap with benchmark items
``personal_data``     detect contact details (PII) and learn context patterns to find more
``secret_scan``       detect credentials, scanning identical content once per rule version
``packing``           pack tokens into fixed-length sequences
====================  ==========================================================================

Each operator maps DataFrames to DataFrames. ``queries`` applies them to a directory of tables.

All operators follow the same input contract: rows with a null id are dropped, rows are
deduplicated by id (see :func:`staylens.llm.corpus.deduplicate_by_key`), null text is treated as
empty, empty input produces an empty result, and unreferenced columns never affect the operator.
"""
