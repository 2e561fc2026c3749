"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to one exponent and normalised again.
An exponent of 1 keeps the natural shares and 0 makes all sources equal.  Bisection
finds the exponent that meets a target entropy, or the flattest mix in which no source
is repeated more often than allowed.

The weights are realised within a token budget.  Every pass over a source deals
its documents into blocks at random.  A source gets as many whole passes as fit
its share of the budget, then whole blocks of one more pass, and then part of a
block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.stored import stored

#: Tokens in one block; a source has as many blocks as it needs.
BLOCK_TOKENS = 1 << 20
_TOKEN = r"[^ \t\n\x0B\f\r]+"


def count_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_TOKEN)), F.lit(0)).cast("long")


def weights_at(shares: dict[str, float], exponent: float) -> dict[str, float]:
    raised = {source: share**exponent for source, share in shares.items() if share > 0}
    total = sum(raised.values())
    return {source: value / total for source, value in raised.items()}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def solve_weights(
    tokens: dict[str, int], budget: int, target_entropy: float | None = None, max_repeats: float | None = None
) -> dict[str, float]:
    """Source weights for one of the two targets; sources without tokens have none.

    ``target_entropy`` is in nats.  The result is the mix closest to the natural
    shares that reaches it, or the equal mix if none does.  ``max_repeats`` is how
    often a source may be read in full.  The result is the most even mix within that
    limit, or the natural shares if even they exceed it.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    total = sum(tokens.values())
    if not total:
        return {}
    shares = {source: n / total for source, n in tokens.items()}

    def even_enough(exponent: float) -> bool:
        return entropy(weights_at(shares, exponent)) >= target_entropy

    def too_repeated(exponent: float) -> bool:
        return any(w * budget > max_repeats * tokens[s] for s, w in weights_at(shares, exponent).items())

    low, high = 0.0, 1.0
    holds_below = even_enough if max_repeats is None else too_repeated
    if holds_below(high):
        return weights_at(shares, high)
    if not holds_below(low):
        return weights_at(shares, low)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if holds_below(middle) else (low, middle)
    return weights_at(shares, low if max_repeats is None else high)


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    seed: int = 7,
) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` repeated or sampled to the target weights.

    ``budget`` is the number of tokens wanted, by default as many as ``docs`` has.
    Added columns: ``n_tokens``; ``weight`` of the source; ``pass``, from 0; and
    ``position``, a number that orders the documents of a pass block by block.
    Read by ``pass`` and ``position``, sources are mixed evenly.  Input columns with
    these names are replaced.  Null and empty sources are one source.  Documents
    without tokens are never drawn.  The sum of tokens differs from the budget by less than
    one document for each source, where documents do not repeat.

    The plan has one row for each source and passes through the driver.
    """
    rows = docs.drop("n_tokens", "weight", "pass", "position").where(F.col("text").rlike(_TOKEN)).select(
        F.struct("*").alias("row"),
        count_tokens(F.col("text")).alias("n_tokens"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.xxhash64("doc_id", F.lit(seed)).alias("deal"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("order"),
    )
    sizes = stored(rows.drop("row"), "tokens")
    tokens = {row["source"]: row["n"] for row in sizes.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    budget = sum(tokens.values()) if budget is None else budget
    weights = solve_weights(tokens, budget, target_entropy, max_repeats)
    plan = [
        (source, weight, *divmod(round(weight * budget), tokens[source]), math.ceil(tokens[source] / BLOCK_TOKENS))
        for source, weight in weights.items()
    ]
    plan_table = docs.sparkSession.createDataFrame(plan, "source string, weight double, whole long, rest long, blocks long")
    plan_table = plan_table.join(_last_pass(sizes, plan_table, seed), "source", "left")
    in_last_pass = (F.col("place") < F.col("last")) | ((F.col("place") == F.col("last")) & (F.col("order") <= F.col("cut")))
    return (
        rows.join(F.broadcast(plan_table), "source")
        .withColumn("place", _place(seed))
        .withColumn("passes", F.col("whole") + F.when(in_last_pass, 1).otherwise(0))
        .where("passes > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), (F.col("passes") - 1).cast("int"))))
        .select("row.*", "n_tokens", "weight", "pass", _position(seed).alias("position"))
    )


def _place(seed: int) -> Column:
    """The block of a document, and before it a number that puts the blocks of a source in random order."""
    block = F.pmod("deal", "blocks")
    return F.struct(F.xxhash64(block, F.lit(seed)).alias("key"), block.alias("block"))


def _position(seed: int) -> Column:
    """Blocks in random order for each pass, and documents in random order within them."""
    block = F.shiftleft(F.xxhash64("source", "place.block", "pass", F.lit(seed)).bitwiseAND(F.lit(0x3FFFFFFF)), 32)
    return block.bitwiseOR(F.xxhash64("order", "pass").bitwiseAND(F.lit(0xFFFFFFFF)))


def _last_pass(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``source, last, cut``: the block in which each unfinished pass ends, and the last ``order`` that still fits there.

    Only block totals are summed up along a source, and only within the one block
    that the budget ends in are documents summed up.
    """
    rows = sizes.join(F.broadcast(plan.where("rest > 0")), "source").withColumn("place", _place(seed))
    upto = Window.partitionBy("source").orderBy("place")
    ending = (
        rows.groupBy("source", "place", "rest")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("upto", F.sum("size").over(upto))
        .where("upto >= rest AND upto - size < rest")
        .select("source", F.col("place").alias("last"), (F.col("upto") - F.col("size")).alias("before"))
    )
    within = Window.partitionBy("source").orderBy("order")
    return (
        rows.join(F.broadcast(ending), "source")
        .where("place = last")
        .withColumn("fits", F.col("before") + F.sum("n_tokens").over(within) <= F.col("rest"))
        .groupBy("source", "last")
        .agg(F.max(F.when(F.col("fits"), F.col("order"))).alias("cut"))
    )
