"""Operators that turn a raw text corpus into training data for language models.

Operators that score or flag rows return every input row with result columns added. A result
column overwrites an input column of the same name; all other columns pass through unchanged,
regardless of name. Null text is treated as an empty string.

Nothing else in the library depends on this package.
"""

from tracklake.operators.kernels import register_pickle_by_value

register_pickle_by_value(__name__)
