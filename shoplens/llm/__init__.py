"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source``, ...) and a job ``(spark, data_dir)`` that applies it to
``<data_dir>/documents.parquet``:

- ``spot_signatures``: fingerprints from word chains behind common words.
- ``near_dedup``: near copies by MinHash bands and sequential verification.
- ``curve_packing``: fixed-length training sequences of similar documents.
- ``secret_scan``: credentials, judged by who else holds them.
- ``exact_dedup``: copies found through filters over immutable snapshots.
- ``quality_ranking``: a quality score learnt from preference pairs.
- ``source_mixing``: repetition of sources up to target weights.
- ``license_scan``: licence families of paragraphs.
- ``repeat_removal``: passages that occur earlier in the corpus.
- ``token_files``: entropy-coded token files.
- ``filter_audit``: how filters interact, in every order they may run in.
- ``phrase_index``: benchmark passages, found through a positional index.
- ``collocations``: phrases whose words come together more often than apart.
"""
