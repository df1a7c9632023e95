"""Preparing a text corpus for language-model training.

Every operator takes and returns DataFrames of documents
(``doc_id, text, lang, source, n_chars``); :mod:`quarry.llm.queries` applies
each one to the tables of a folder.  Nothing outside this subpackage imports it.
"""
