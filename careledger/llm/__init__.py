"""Text-corpus preparation for language-model training.

Each module holds one operator on a table of documents (or embeddings);
:mod:`careledger.llm.jobs` applies them to the tables of a folder.
"""
