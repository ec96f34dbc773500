"""Remove boilerplate: lines that are spread over many different sites.

How often a line occurs says little, as one large site may repeat its own text endlessly. What
marks a licence notice or a cookie banner is the number of sites that carry it. That number is
estimated with one HyperLogLog sketch per line, which tasks merge before the shuffle, so that even
the commonest line costs a few kilobytes. Only lines too close to the threshold to trust the
estimate are counted exactly. Everything runs in built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from txflow.llm.columns import (
    broadcast_if_small,
    fingerprint,
    row_fingerprint,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from txflow.sources.scratch import Scratch, materialize

_WHITE_SPACE = " \t\v\f\r"

# An estimate is trusted if it is this many standard errors away from the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Each row, its ``text`` without the lines found on at least ``min_sites`` sites.

    Adds ``n_lines`` and ``n_removed``. Lines end at a line feed, and are compared without the white
    space around them. Blank lines always stay. With ``keep_first``, a line stays in the document
    with the smallest id, so that a widely copied article doesn't vanish from the corpus.

    A null text stays null and, like an empty one, has no lines. Texts of any length are read whole.
    All null sites together count as one, and a null id is never the first. Repeated rows add no
    site and come out alike. Columns with the name of a result are replaced by it, and others are
    untouched. No rows give no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(_explode_lines(docs, site))
        shared = scratch.store(
            _find_boilerplate_lines(lines, min_sites, sketch_bits, scratch)
        )
        doomed = lines.join(broadcast_if_small(shared), "line")
        if keep_first:
            doomed = doomed.filter(
                coalesce(col("doc_id") != col("first_id"), lit(True))
            )
        removals = materialize(
            doomed.groupBy("key").agg(collect_set("place").alias("places"))
        )

    text = col("row")["text"].cast("string")
    rows = wrap_row(docs, key=row_fingerprint()).join(removals, "key", "left")
    rows = rows.withColumn("lines", split(text, "\n"))
    staying = array_except(sequence(lit(0), size("lines") - 1), "places")
    cleaned = concat_ws("\n", transform(staying, lambda place: col("lines")[place]))
    return unwrap_row(
        rows,
        text=when(col("places").isNull(), text).otherwise(cleaned),
        n_lines=when(text != "", size("lines")).otherwise(0).cast("long"),
        n_removed=coalesce(array_size("places"), lit(0)).cast("long"),
    )


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """One narrow row for each line that isn't blank."""
    keyed = docs.select(
        "doc_id", row_fingerprint().alias("key"), xxhash64(site).alias("site"), "text"
    )
    lines = keyed.select(
        "*", posexplode(split(text_or_empty(), "\n")).alias("place", "content")
    )
    content = btrim("content", lit(_WHITE_SPACE))
    return lines.filter(content != "").select(
        "doc_id", "key", "site", "place", fingerprint(content).alias("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Each ``line`` that is on enough sites, and the ``first_id`` of the documents that have it."""
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    plausible = scratch.store(
        lines.groupBy("line")
        .agg(estimate.alias("sites"), F.min("doc_id").alias("first_id"))
        .filter(col("sites") >= min_sites - margin)
    )
    is_certain = col("sites") > min_sites + margin
    recounted = (
        lines.join(
            broadcast_if_small(plausible.filter(~is_certain)), "line", "left_semi"
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"), F.min("doc_id").alias("first_id"))
        .filter(col("sites") >= min_sites)
    )
    return plausible.filter(is_certain).unionByName(recounted).drop("sites")
