"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and, where it helps, a job that
applies it to the tables of a corpus folder (``documents``, ``pages``,
``embeddings``, each ``<name>.parquet``):

* ``quality``    language-model perplexity and repetition rules
* ``near_dups``  similarity join of documents on word shingles
* ``pii``        keyed, type-consistent replacements for personal data
* ``mixing``     token budgets over a tree of domains, languages and sources
* ``packing``    cutting documents into full training sequences
* ``sharding``   shards of equal bytes, tokens and rows
* ``neighbours`` nearest vectors through multi-index hashing
* ``warc``       web archives packaged as ZIP files
* ``language``   a byte convolutional network that names a text's language
* ``html_text``  the main text of web pages
* ``divergence`` how the sources of a language differ in their words
* ``vector_codes`` vectors compressed to short codes
* ``licenses``   licence notices in texts
"""
