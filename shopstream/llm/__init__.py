"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator; ``queries`` applies them to a folder of tables
(``documents``, ``labels``, ``embeddings``). Nothing outside this package imports it.
"""
