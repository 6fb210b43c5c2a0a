"""Preparation of text corpora for training language models.

One module per operator: language identification, fingerprint near-duplicates,
repeated passages, main text of web pages, toxicity, source mixing, embedding
near-duplicates, byte-pair encoding, boilerplate lines, url rules, secrets,
hard negatives and spelling variants.
``queries`` applies each to a whole table.  Nothing outside this package
depends on it.
"""
