"""Allow or block web pages by listed URLs: a blocked Bloom filter, then an exact hash join.

A listed URL is a host and the beginning of a path.  It covers the host, all its subdomains
and every path that begins like its own; the longest one that covers a page decides.

Each page's URL is reduced to the few entries that could cover it: the last labels of its
host with the first characters of its path, in the sizes that occur in the list.  A blocked
Bloom filter of the list, small enough for every task whatever the list's size, drops almost
all entries that are not listed.  The possible hits that remain are joined to the list
itself, which removes the filter's false positives.  A fuller filter lets more entries
through to the join and never changes a verdict.

Everything is a DataFrame expression; no Python code runs in the tasks.
"""

from __future__ import annotations

import functools
import operator
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter holds blocks of 8 words of 64 bits, one bit in each word for an entry.
BLOCK_WORDS = 8
ENTRIES_PER_BLOCK = 32
# At most so many blocks, about 10 MB as a broadcast table.
MAX_BLOCKS = 1 << 16


def lower_ascii(text: Column) -> Column:
    """A to Z as a to z; all other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` and the path up to ``?`` or ``#``; empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return lower_ascii(host), path


def block_of(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry, F.lit(0)), F.lit(blocks))


def bit_in_word(entry: Column, word: int) -> Column:
    """The entry's one bit in a word of its block."""
    place = F.shiftrightunsigned(F.xxhash64(entry), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def blocked_filter(entries: DataFrame, blocks: int) -> DataFrame:
    """block, word_0 .. word_7: the Bloom filter of the column ``entry``."""
    words = [F.bit_or(bit_in_word(F.col("entry"), i)).alias(f"word_{i}") for i in range(BLOCK_WORDS)]
    return entries.groupBy(block_of(F.col("entry"), blocks).alias("block")).agg(*words)


def possible_hits(entries: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows whose column ``entry`` passes the filter."""
    bits = [(F.col(f"word_{i}"), bit_in_word(F.col("entry"), i)) for i in range(BLOCK_WORDS)]
    passes = functools.reduce(operator.and_, (word.bitwiseAND(bit) == bit for word, bit in bits))
    return entries.join(F.broadcast(bloom), block_of(F.col("entry"), blocks) == F.col("block")).filter(passes)


def judge(pages: DataFrame, listed: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every page; columns of these names are replaced.

    ``listed`` has the columns host, path and verdict.  ``rule`` is the host and path of the
    longest listed URL that covers the page.  Where none does, it is null and the verdict is
    ``unlisted``.  Between rules of one length, the longer host wins; between two verdicts of
    one rule, the later in the alphabet, so ``block`` beats ``allow``.  A listed null path
    covers all paths; a listed URL without a host or verdict is ignored.  A null URL, or one
    without ``://``, has an empty host and path, which no rule covers.  Repeated pages each
    get their verdict.
    """
    listed = listed.filter("host != '' AND verdict IS NOT NULL").select(
        lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    )
    listed = listed.withColumn("entry", F.concat("rule_host", "rule_path"))
    blocks = min(MAX_BLOCKS, 1 + listed.count() // ENTRIES_PER_BLOCK)
    # Different sizes of host and path in the list; they stay few while the list grows.
    labels, characters = F.size(F.split("rule_host", r"\.")), F.char_length("rule_path")
    sizes = listed.select(labels.alias("labels"), characters.alias("characters")).distinct().collect()

    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    covering = [
        F.concat(F.substring_index("host", ".", -size["labels"]), F.left("path", F.lit(size["characters"])))
        for size in sizes
    ]
    covering = F.array_distinct(F.array(*covering)) if covering else F.array().cast("array<string>")
    entries = judged.filter("host != ''").select("host", "path", F.explode(covering).alias("entry"))
    hits = possible_hits(entries, blocked_filter(listed, blocks), blocks).select("host", "path", "entry").distinct()

    longest = F.max(F.struct(F.char_length("entry"), F.char_length("rule_host"), "entry", "verdict"))
    found = hits.join(listed, "entry").groupBy("host", "path").agg(longest.alias("found"))
    found = found.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("found").alias("_found"))
    return (
        judged.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
        .withColumns({"rule": F.col("_found.entry"), "verdict": F.coalesce("_found.verdict", F.lit(unlisted))})
        .drop("_host", "_path", "_found")
    )
