"""Operators that turn crawled pages and documents into training data for language models.

Every operator takes and returns DataFrames; the ``*_report`` functions at the
end of each module apply one operator to a whole table under ``base``.
"""
