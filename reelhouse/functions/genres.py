"""Genre list parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_genres(col: Column | str) -> Column:
    """Split a pipe-joined genre list on every literal ``|``.

    Pieces are not trimmed and empty pieces are kept: ``A||B`` gives
    ``[A, "", B]`` and a trailing pipe gives a final empty piece.  The pattern
    is escaped because ``split`` takes a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, r"\|", -1)
