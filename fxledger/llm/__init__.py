"""Preparing text for language-model training.

Each module holds one operator over a table of documents (or web pages):

* ``language``      - which language a text is in, and dropping the rest.
* ``lines``         - removing lines that many documents share.
* ``nearcopies``    - groups of documents that are nearly the same.
* ``decontaminate`` - documents that hold benchmark passages.
* ``mixing``        - how often each document enters a weighted mix.
* ``pseudonyms``    - replacing personal numbers by stand-ins of equal form.
* ``rules``         - cleaning lines, then judging what is left.
* ``urls``          - allowing and blocking web pages by their address.
* ``quality``       - a quality score from compressed sizes.
* ``manifest``      - a Merkle tree over a dataset, and checks against its root.
* ``passages``      - removing passages that occur more than once.
* ``spelling``      - leading spelling variants to the usual spelling.
* ``toxicity``      - a toxicity score that ignores which group is named.

``jobs`` applies them to the tables in a folder.
"""
