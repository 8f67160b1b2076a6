"""Space tokenising with the rules of Java's ``String.split(" ")``.

A line is cut at every single space (U+0020). Leading and inner empty tokens
are kept, trailing empty tokens are dropped: ``""`` gives one empty token and
a non-empty line of only spaces gives none. Spark's ``split`` keeps trailing
empties, so trailing spaces are trimmed first (``rtrim`` removes spaces only,
never tabs or carriage returns).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line``; an empty array for all-space lines."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), F.array().cast("array<string>"))
            .when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_file_lines(text: Column | str) -> Column:
    """Array of the lines of a whole-file string, cut at line feeds.

    A final line feed does not start another line, carriage returns stay in
    their line, and null or empty text has no lines.
    """
    text = F.col(text) if isinstance(text, str) else text
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return (F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
            .otherwise(F.split(body, "\n", -1)))
