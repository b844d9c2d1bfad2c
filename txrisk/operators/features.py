"""Per-transaction features: customer and terminal means, distinct terminals, ratios.

The features are whole-group statistics (the mean over all of a customer's
rows, later ones included). Those of a terminal are computed as grouped
aggregates and joined back on the key rather than as unordered windows: an
aggregate is partially combined on the map side, so the hot e-commerce terminal
that carries a large share of all rows never has to fit in one task, while a
window over the same key would sort the whole group in a single task. The
lookup side has one row per key; AQE broadcasts it when it is small and
otherwise splits the skewed key on the fact side.

One card only makes a few payments a day. The model features therefore take a
card's figures from a window over its rows, which lie together since their
repeats were dropped, so that the rows are not shuffled again for a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk import FEATURE_NAMES

# Amount limit of the first fraud scenario.
AMOUNT_LIMIT = 220.0


def distinct_rows(df: DataFrame, together: str | None = None) -> DataFrame:
    """Drop exact repeats of whole rows.

    With ``together``, rows that are equal in this column end up in one task and
    lie there in order of it and of their date. Windows over it then need neither
    a shuffle nor a sort of their own, and no task holds its rows in a hash table.

    Both forms compare every selected column, so the optimizer cannot prune them
    differently in each branch of a plan: the branches that read the same
    distinct rows share one shuffle (a reused exchange).
    """
    if together is None:
        return df.distinct()
    whole = sorted(df.columns, key=lambda name: (name != together, name != "date"))
    number = F.row_number().over(Window.partitionBy(*whole).orderBy(together))
    return df.repartition(together).withColumn("_copy", number).where("_copy = 1").drop("_copy")


def join_on(df: DataFrame, other: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` with a null-safe equality, keeping one ``key`` column.

    A plain equality makes the optimizer infer ``key IS NOT NULL`` and push it
    below each side's distinct, so the branches stop being identical and each
    re-reads and re-shuffles the input. The null-safe form keeps them equal,
    and the shuffle of the distinct rows is done once and reused.
    """
    renamed = other.withColumnRenamed(key, "_k")
    joined = df.join(renamed, df[key].eqNullSafe(renamed["_k"]), how)
    return joined.drop("_k")


def customer_lookup(tx: DataFrame) -> DataFrame:
    """Per customer: mean amount and number of distinct terminals used."""
    return tx.groupBy("CUSTOMER_ID").agg(
        F.avg("TX_AMOUNT").alias("f_mean_customer_TX_AMOUNT"),
        F.count_distinct("TERMINAL_ID").alias("f_unq_terminals_per_customer"),
    )


def terminal_lookup(tx: DataFrame) -> DataFrame:
    """Per terminal: mean amount."""
    return tx.groupBy("TERMINAL_ID").agg(
        F.avg("TX_AMOUNT").alias("f_mean_terminal_TX_AMOUNT"))


def customer_mean(tx: DataFrame, name: str = "customer_mean") -> DataFrame:
    """Every row with its customer's mean amount over all of its rows."""
    means = tx.groupBy("CUSTOMER_ID").agg(F.avg("TX_AMOUNT").alias(name))
    return join_on(tx, means, "CUSTOMER_ID")


def terminal_mean(tx: DataFrame, name: str = "terminal_mean") -> DataFrame:
    """Every row with its terminal's mean amount over all of its rows."""
    means = tx.groupBy("TERMINAL_ID").agg(F.avg("TX_AMOUNT").alias(name))
    return join_on(tx, means, "TERMINAL_ID")


# Log2 of the registers of the distinct-terminal sketch. Its standard error is
# about 1.6%, and counts of a few terminals are exact, so that even among many
# cards no small count is far off.
SKETCH_LG_K = 12


def distinct_terminals(
    tx: DataFrame, over: str = "customer", approx: bool = False, lg_k: int = SKETCH_LG_K,
    name: str = "distinct_terminals",
) -> DataFrame:
    """Every row with the number of distinct terminals in its group.

    ``over="customer"`` counts a card's terminals. ``over="terminal"`` counts
    within the row's own terminal, which is always 1. ``approx`` uses a
    HyperLogLog sketch with 2^``lg_k`` registers.
    """
    key = {"customer": "CUSTOMER_ID", "terminal": "TERMINAL_ID"}[over]
    count = (F.hll_sketch_estimate(F.hll_sketch_agg("TERMINAL_ID", lg_k)) if approx
             else F.count_distinct("TERMINAL_ID"))
    counts = tx.groupBy(key).agg(count.cast("bigint").alias(name))
    return join_on(tx, counts, key)


def ratio(amount: Column, mean: Column) -> Column:
    """Amount over a mean; null when the mean is 0 instead of an error or infinity."""
    return F.try_divide(amount, mean)


def amount_rule(amount: Column, limit: float = AMOUNT_LIMIT) -> Column:
    """1 when the amount is strictly above the limit, else 0 (null amounts are 0)."""
    return F.when(amount > F.lit(limit), 1).otherwise(0)


def with_lookups(tx: DataFrame, customers: DataFrame, terminals: DataFrame,
                 how: str = "left") -> DataFrame:
    """Join the customer lookup and then the terminal lookup onto rows."""
    return join_on(join_on(tx, customers, "CUSTOMER_ID", how), terminals, "TERMINAL_ID", how)


def group_figures(tx: DataFrame, over: str = "customer", approx: bool = False) -> DataFrame:
    """Every row with the three features that describe its whole card or terminal.

    The others follow from these and the row itself (see ``row_features``), so
    rows can be moved and kept without them.
    """
    distinct = (F.hll_sketch_estimate(F.hll_sketch_agg("TERMINAL_ID", SKETCH_LG_K)) if approx
                else F.count_distinct("TERMINAL_ID")).cast("bigint")
    card = Window.partitionBy("CUSTOMER_ID")
    figures = {"f_mean_customer_TX_AMOUNT": F.avg("TX_AMOUNT").over(card)}
    if over == "customer":
        # Windows have no distinct count.
        used = (F.hll_sketch_estimate(F.hll_sketch_agg("TERMINAL_ID", SKETCH_LG_K).over(card)) if approx
                else F.size(F.collect_set("TERMINAL_ID").over(card)))
        figures["f_unq_terminals_per_customer"] = used.cast("bigint")
    terminals = tx.groupBy("TERMINAL_ID").agg(
        F.avg("TX_AMOUNT").alias("f_mean_terminal_TX_AMOUNT"),
        *([distinct.alias("f_unq_terminals_per_customer")] if over == "terminal" else []),
    )
    return join_on(tx.withColumns(figures), terminals, "TERMINAL_ID")


def row_features(rows: DataFrame) -> DataFrame:
    """Add the features that follow from a row and its ``group_figures``."""
    amount = F.col("TX_AMOUNT")
    return rows.withColumns({
        "f_TX_AMOUNT": amount,
        "f_TX_TIME_SECONDS": F.col("TX_TIME_SECONDS"),
        "f_customer_amount_ratio": ratio(amount, F.col("f_mean_customer_TX_AMOUNT")),
        "f_terminal_amount_ratio": ratio(amount, F.col("f_mean_terminal_TX_AMOUNT")),
    })


def feature_columns(tx: DataFrame, over: str = "customer", approx: bool = False) -> DataFrame:
    """The seven model features of every row, plus the columns it came with.

    ``over`` and ``approx`` choose how distinct terminals are counted (see
    ``distinct_terminals``); the default is the exact count per customer.
    """
    return row_features(group_figures(tx, over, approx)).select(*tx.columns, *FEATURE_NAMES)


def amount_screen(tx: DataFrame, limit: float = AMOUNT_LIMIT) -> DataFrame:
    """The amount rule and both amount ratios for every transaction."""
    customers = tx.groupBy("CUSTOMER_ID").agg(F.avg("TX_AMOUNT").alias("customer_mean"))
    terminals = tx.groupBy("TERMINAL_ID").agg(F.avg("TX_AMOUNT").alias("terminal_mean"))
    joined = with_lookups(tx, customers, terminals)
    return joined.select(
        "TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT",
        amount_rule(F.col("TX_AMOUNT"), limit).alias("amount_rule"),
        "customer_mean", "terminal_mean",
        ratio(F.col("TX_AMOUNT"), F.col("customer_mean")).alias("f_customer_amount_ratio"),
        ratio(F.col("TX_AMOUNT"), F.col("terminal_mean")).alias("f_terminal_amount_ratio"),
    )


def assemble(df: DataFrame, names: list[str] | None = None, out: str = "features") -> DataFrame:
    """Pack feature columns into one array of doubles in model order.

    A row with any null feature gets a null array rather than failing.
    """
    names = names or FEATURE_NAMES
    any_null = F.lit(False)
    for n in names:
        any_null = any_null | F.col(n).isNull()
    packed = F.array(*[F.col(n).cast("double") for n in names])
    return df.withColumn(out, F.when(any_null, F.lit(None)).otherwise(packed))
