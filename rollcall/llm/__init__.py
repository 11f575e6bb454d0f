"""Prepare text for language-model training: extract, filter, deduplicate, mask and encode it.

Nothing else in the library depends on this package. See ``README.md`` in this directory for an
overview. All operators follow these rules:

* Texts are read in full, regardless of length. Null text is treated as an empty string.
* An empty input table produces an empty result with the usual schema.
* Operators read only the columns they reference, so other columns may have any name or value.
* Row-wise operators return a result for every row, including duplicates and rows with a null id.
  Operators that compare rows return one result per id, breaking ties by the lowest id.
"""
