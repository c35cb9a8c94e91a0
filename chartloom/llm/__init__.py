"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

DataFrame operators:

* ``curve_search``: approximate nearest neighbour search using shifted Hilbert curves.
* ``main_text``: main content extraction from web pages, based on each host's typical layout.
* ``toxicity``: toxic span detection and document scoring with a conditional random field.
* ``language``: language identification using prediction by partial matching (PPM).
* ``packing``: best-fit sequence packing that puts conflicting documents in separate training sequences.
* ``repeats``: substring deduplication with suffix arrays.
* ``simhash``: near-duplicate clustering.
* ``url_filter``: URL allowlists and blocklists, prefiltered with a blocked Bloom filter.
* ``decontamination``: detection of benchmark passages within a maximum edit distance.
* ``token_counts``: exact token counts using a lookup table of frequent pre-tokens.
* ``piece_coding``: SentencePiece encoding (by backtracking) and decoding.
* ``lexical_search``: top-k document retrieval, scanning with an automaton built from the query terms.
* ``prefix_trie``: shared conversation prefixes and the resulting token savings.

``jobs`` runs each operator on the tables in a data directory, and ``stages`` wraps five of them as pipeline stages.
"""
