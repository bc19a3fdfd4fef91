"""Text expressions for lines and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column | str) -> Column:
    """Split a line into words at every single space, like the JVM's ``split(" ")``.

    * leading and inner empty words are kept (``" a"`` gives ``["", "a"]``,
      ``"a  b"`` gives ``["a", "", "b"]``);
    * trailing empty words are dropped (``"a b  "`` gives ``["a", "b"]``);
    * the empty line gives one empty word, a line of only spaces gives none;
    * tabs, CR, punctuation, case and Unicode form stay inside the words.

    Spark's ``split`` keeps trailing empty strings, so the line is first
    stripped of trailing spaces (``rtrim`` removes U+0020 only).
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def contains_literal(line: Column | str, needle: str) -> Column:
    """True where ``line`` holds ``needle`` as a literal, case-sensitive substring."""
    line = F.col(line) if isinstance(line, str) else line
    return line.contains(F.lit(needle))


def is_blank_line(line: Column | str) -> Column:
    """True for a line made of one or more spaces and nothing else."""
    line = F.col(line) if isinstance(line, str) else line
    return (line != F.lit("")) & (F.rtrim(line) == F.lit(""))
