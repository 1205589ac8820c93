"""Texts as lists of units, in Arrow columns.

A unit is a word with the white space before it, or white space at the end of a text;
so the units of a text always add up to the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# UTF-8 never holds this byte.
_BORDER = b"\xff"
_SPACE = r"\x09-\x0D\x20"


def slices(batches, column: int, size: int = 8 << 20):
    """The rows of Arrow batches in slices of about `size` bytes of text. A longer text
    is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, as UTF-8 bytes. A null or empty text has one empty unit."""
    raw = pc.fill_null(texts, "").cast(pa.binary())
    marked = pc.replace_substring_regex(raw, pattern=f"([^{_SPACE}])([{_SPACE}])", replacement=rb"\1" + _BORDER + rb"\2")
    return pc.split_pattern(marked, pattern=_BORDER)
