"""Preparation of language-model training data: near-duplicates, benchmark
overlap, licences, secrets, boilerplate, toxicity, web archives and tokens."""
