"""Texts rearranged so that a model learns to fill in a missing middle.

A single regular expression, matched against the whole text, keeps the end of
each line. Their number and the two places to cut at come from that one match;
nothing walks over the lines. Which lines are cut and which order the parts
take is drawn from a hash of the key, so every run gives the same result.
"""

from __future__ import annotations

import hashlib

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.text import per_text, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Lines with the line feed that ends them. Parts that took their characters never give them back.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")


def draws(seed: int, key: int | None) -> list[int]:
    """Four numbers of 32 bits from a hash of seed and key; a null key counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def rearrange(text: str, numbers: list[int], percent: int = 100, suffix_first_percent: int = 50) -> tuple:
    """(lines, form, characters of the prefix and of the middle, output) of one text.

    The form is `psm` or `spm` by the order of the parts, or `plain` for a
    text left as it is: an empty one, one that contains a marker, and all but
    `percent` of the others.
    """
    a, b, chosen, order = numbers
    ends = [0, *LINES.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= percent:
        return n, "plain", None, None, text
    first, second = (ends[k] for k in sorted((a % (n + 1), b % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < suffix_first_percent:
        return n, "spm", first, second - first, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", first, second - first, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, from output and form."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
            .when(form == "spm", F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1))))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rearrange each whole text for learning to fill in the middle.

    Returns (key, n long, form string, prefix_chars long, middle_chars long,
    output string), one row per input row; further columns are left out. A
    null text counts as empty and stays plain, as does a text that has a
    marker already. Rows that are equal in key and text come out equal.
    """
    def each(keys, texts):
        return (rearrange(t, draws(seed, None if k is None else int(k)), percent, suffix_first_percent)
                for k, t in zip(keys, texts))

    parts = per_text(lambda: each, "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>")
    return docs.select(F.col(key), parts(F.col(key).cast("string"), text_or_empty(text)).alias("p")).select(key, "p.*")
