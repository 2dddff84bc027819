"""Text preparation for language-model training: filtering, deduplication, mixing and archives.

Every operator takes and returns DataFrames. ``queries`` applies each one to a directory of tables.
The rest of the library does not depend on this package.
"""
