"""Training data preparation for language models: filter, deduplicate, mix, pack and tokenize.

Documents are rows with an integer ``doc_id`` and a ``text``; null text is treated as empty. Other
columns may have any name. The rest of the library does not depend on this package.
"""
