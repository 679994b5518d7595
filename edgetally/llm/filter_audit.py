"""What corpus filters remove in every order in which they could run.

A document is one bit mask of the filters that it fails. Sets of filters that
have already run are the states of a lattice, and running one more filter is an
edge between two states. What an edge removes depends on its state only, so all
orders are read from the same few edges: an order is a path through the lattice,
and counting the paths that reach and leave every state tells how many orders
use an edge. The sum of removals weighted by these counts is each filter's
Shapley value times the number of orders.

Documents are counted by mask before anything meets an edge, so the work behind
the first aggregation depends on the number of filters and parts, not of texts.

Defined cases: a null text or part counts as empty; a text without words fails
the word count only; of rows that repeat an id and its text, one counts as the
first of its text; a row without an id is never the first beside one that has an
id; several labels of one id count as one document with any of them; an empty
table gives no parts and so no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.text import stored

# The filters, in the order of their bits.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
_WORD = r"[^\x20\x09-\x0D]+"
_NO_ID = (1 << 63) - 1


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` of every edge of the lattice of filter sets.

    ``state`` has a bit for each filter that has run, and ``orders`` is the
    number of orders that run ``filter`` next in this state.
    """
    last = (1 << filters) - 1
    reaching, leaving = {0: 1}, {last: 1}
    for state in range(1, last + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(last - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return [
        (state, f, reaching[state] * leaving[state | 1 << f])
        for state in range(last)
        for f in range(filters)
        if not state >> f & 1
    ]


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part and by the filters that they fail.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % of
    the characters are A-Z. D: holds a symbol of ``#$%&*|``. E: a smaller id has
    the same text. Per part (the language) and mask: documents, those labelled
    good and those labelled toxic.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("chars"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbol"),
        F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("words"),
    )
    words = F.size("words")
    fails = (
        words < 200,
        100 * F.size(F.array_distinct("words")).cast("long") < 50 * words.cast("long"),
        100 * F.col("capitals").cast("long") > 3 * F.col("chars").cast("long"),
        F.col("symbol"),
    )
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))
    one = lambda name: F.max(F.coalesce((F.col(name) == 1).cast("long"), F.lit(0))).alias(name)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(one("quality"), one("toxic"))
    rows = stored(
        measured.select("doc_id", "part", "digest", mask.alias("failed"))
        .join(marks, "doc_id", "left")
        .fillna(0, ["quality", "toxic"]),
        "filter-audit",
    )

    # Count every row as a repeat, then move the first row of each text back.
    def counted(table: DataFrame, failed, documents: int) -> DataFrame:
        return table.select(
            "part", failed.alias("failed"), F.lit(documents).cast("long").alias("documents"),
            (documents * F.col("quality")).alias("good"), (documents * F.col("toxic")).alias("toxic"),
        )

    first = F.min_by(F.struct("part", "failed", "quality", "toxic"), F.coalesce("doc_id", F.lit(_NO_ID)))
    firsts = rows.groupBy("digest").agg(first.alias("first")).select("first.*")
    repeated = F.col("failed") + REPEATED
    tables = counted(rows, repeated, 1), counted(firsts, repeated, -1), counted(firsts, F.col("failed"), 1)
    return (
        tables[0].unionByName(tables[1]).unionByName(tables[2])
        .groupBy("part", "failed")
        .agg(*(F.sum(n).alias(n) for n in ("documents", "good", "toxic")))
    )


def audit_filter_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order's steps, from documents counted by part and failed filters.

    Per part, ``filter_order`` and ``step``: documents kept after the step,
    removed by it, redundant (failing its filter but removed before), those that
    fail this filter only, labelled ones lost, and the filter's removals summed
    over all orders. Orders and edges are tables of n! * n and n * 2**(n-1) rows.
    """
    edges = F.array(*(
        F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"), F.lit(orders).alias("orders"))
        for state, f, orders in lattice_edges(len(filters))
    ))
    bit = F.expr("shiftleft(1, filter)")
    fails = F.col("failed").bitwiseAND(bit) != 0
    alive = F.col("failed").bitwiseAND(F.col("state")) == 0
    total = lambda condition, of="documents": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")
    on_edges = (
        counts.select("*", F.inline(edges))
        .groupBy("part", "state", "filter", "orders")
        .agg(
            total(alive & ~fails).alias("kept"),
            total(alive & fails).alias("removed"),
            total(~alive & fails).alias("redundant"),
            total(F.col("failed") == bit).alias("unique_fails"),
            total(alive & fails, "good").alias("good_lost"),
            total(alive & fails, "toxic").alias("toxic_lost"),
        )
        .withColumn(
            "shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter"))
        )
    )
    steps = [
        ("".join(order), step + 1, sum(1 << filters.index(f) for f in order[:step]), filters.index(order[step]))
        for order in permutations(filters)
        for step in range(len(filters))
    ]
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return on_edges.join(F.broadcast(orders), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley",
    )
