"""Preparation of text corpora for training language models.

Each module holds one operator and the job that applies it to the corpus tables:

- ``minhash_join``: near-duplicate documents, by a Hamming join of MinHash signatures.
- ``lattice_dedup``: near-duplicate embeddings, by hashing to E8 lattice cells.
- ``line_dedup``: repeated lines, returned as compressed keep bitmaps.
- ``language_id``: language identification with string kernels.
- ``packing``: packing of tokenised documents into fixed-length sequences.
- ``decontamination``: benchmark passages, also with changed numbers or names.
- ``site_quality``: document quality with shrunken site-level evidence.
- ``token_counts``: token counts by byte-pair merging.
- ``toxicity``: graded toxicity by ordinal regression.
- ``page_text``: visible text of web pages, laid out as rendered.
- ``secret_scan``: credentials in texts, told from examples by how many owners hold them.
- ``conversation_repair``: conversations put in order by the cheapest edits.
- ``source_divergence``: how the words of each source differ from those of others.

``groups`` and ``components`` are shared: comparing the rows of skewed groups in
blocks, and connected components of links.
"""
