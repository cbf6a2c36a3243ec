"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame; the
function at the end of each module applies it to the ``documents`` table
of a data folder.  Nothing else in the library depends on this package.
"""

from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)
