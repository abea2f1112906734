"""Preparing text and vectors for training language models.

Each module holds one operation that takes DataFrames and returns a DataFrame:

* ``near_duplicates``  -- SimHash fingerprints, linked by small Hamming balls.
* ``language``         -- language of a text by compression against samples.
* ``packing``          -- fill fixed-length training sequences with documents.
* ``credentials``      -- incremental scan of text versions for credentials.
* ``token_files``      -- token ids in compact binary files with document offsets.
* ``quality_rules``    -- word rules and a perplexity band from a model of word pairs.
* ``mixing``           -- pick documents so that sources meet target weights.
* ``vector_search``    -- exact top-k inner products by the threshold algorithm.
* ``quality_votes``    -- quality score voted by similar labelled documents.
* ``personal_data``    -- personal data found by patterns, checksums and context.
* ``filter_audit``     -- what text filters remove under every order of applying them.
* ``repeated_passages`` -- long passages that occur again anywhere, cut byte for byte.
* ``spelling_variants`` -- rare spellings and the common word one letter away.

``jobs`` applies them to the tables of a data folder.
"""
