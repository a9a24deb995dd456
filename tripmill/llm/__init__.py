"""Text corpus preprocessing for language model training.

Documents have an integer ``doc_id`` and a ``text`` column; web pages have an integer ``page_id``,
``url`` and ``html``. Operators read only the columns they need, so additional columns may have any
name. Nothing else in the library depends on this package.
"""
