"""Operators that turn a text corpus into training data for language models.

Inputs are `documents` (doc_id, text, source), `pages` (page_id, url, html) and chat turns. Operators that
return input rows preserve extra columns, and an output column overwrites an input column of the same name.
Nothing else in hiremill depends on this subpackage.
"""
