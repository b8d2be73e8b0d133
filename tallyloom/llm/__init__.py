"""Prepare language model training data from a document corpus.

``quality``           quality filtering with a Kneser-Ney model trained on trusted text
``exact_dedup``       exact deduplication with polynomial fingerprints and chunk comparison
``near_dedup``        near-duplicate detection with MinHash bands and odd sketches
``line_dedup``        hash-based deduplication of lines, paragraphs and word sequences
``suffix_dedup``      byte substring deduplication with suffix arrays
``embedding_dedup``   embedding deduplication with sorted random projections
``secret_scan``       credential detection by pattern matching and token efficiency
``mixing``            upsampling and downsampling of sources to target weights
``token_store``       token ids in raw files, with a minimal perfect hash index
``packing``           fixed-length sequence packing by minimum bin slack
``queries``           runs each of the above on a folder of Parquet tables

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns may have any
names: operators only read or overwrite the columns listed in their docstrings.
"""
