"""The three fraud scenarios that label a transaction batch.

1. Amount: a transaction above 220 is fraud.
2. Compromised terminal: each day ``d`` two terminals are compromised, and
   every transaction there with ``d <= day < d + 28`` is fraud.
3. Compromised card: each day ``d`` three customers are compromised; of the
   rows of those cards with ``d <= day < d + 14`` a third is picked, and a
   picked amount is multiplied by 5 (once per day that picked it).

The last matching scenario wins, and scenario 1 judges the amount before
any inflation. Schedules are ``n`` entities per day, a size fixed by the
parameters, so they are collected once and turned into a map literal: the
labelling of the batch is then a single map-side pass with no shuffle.
Only the pools of scenario 3 need ranking, done with the exact bucketed
selection so that a card with very many rows stays spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.functions.draws import DEFAULT_SEED, u
from txrisk.functions.selection import at_or_below, kth_smallest
from txrisk.operators.features import AMOUNT_LIMIT

TERMINALS_PER_DAY = 2
CUSTOMERS_PER_DAY = 3
TERMINAL_WINDOW = 28
CUSTOMER_WINDOW = 14
INFLATION = 5


def daily_picks(ids: DataFrame, id_col: str, tag: str, days: int, n: int,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """For each day 0..days-1, the ``n`` distinct IDs with the lowest u(tag, day, id).

    The rank filter on ``row_number`` is planned as a window group limit, so
    every map task keeps only its own best ``n`` per day before the shuffle.
    """
    if days <= 0:
        return ids.sparkSession.createDataFrame([], "day int, rank int, entity_id bigint")
    keyed = ids.select(F.col(id_col).cast("bigint").alias("entity_id")).where(
        F.col("entity_id").isNotNull()).distinct()
    per_day = keyed.select(
        "entity_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"))
    order = Window.partitionBy("day").orderBy(u(tag, "day", "entity_id", seed=seed), "entity_id")
    return (
        per_day.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(F.col("day").cast("int"), F.col("rank").cast("int"), "entity_id")
    )


def compromise_schedule(terminal_ids: DataFrame, customer_ids: DataFrame, days: int,
                        n_terminals: int = TERMINALS_PER_DAY,
                        n_customers: int = CUSTOMERS_PER_DAY,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows (kind, day, rank, entity_id) of compromised terminals and customers."""
    terminals = daily_picks(terminal_ids, "TERMINAL_ID", "terminal", days, n_terminals, seed)
    customers = daily_picks(customer_ids, "CUSTOMER_ID", "customer", days, n_customers, seed)
    return (terminals.select(F.lit("terminal").alias("kind"), "*")
            .unionByName(customers.select(F.lit("customer").alias("kind"), "*")))


@dataclass
class Schedule:
    """A collected schedule: for each entity, the days it was compromised."""

    terminal_days: dict[int, list[int]] = field(default_factory=dict)
    customer_days: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def collect(cls, schedule: DataFrame) -> "Schedule":
        out = cls()
        for row in schedule.collect():
            target = out.terminal_days if row["kind"] == "terminal" else out.customer_days
            target.setdefault(int(row["entity_id"]), []).append(int(row["day"]))
        return out

    @property
    def customer_pick_days(self) -> list[int]:
        return sorted({d for days in self.customer_days.values() for d in days})


def _days_map(entries: dict[int, list]) -> Column:
    """A map literal from entity ID to a list of values."""
    if not entries:
        return F.create_map().cast("map<bigint,array<int>>")
    parts = []
    for key in sorted(entries):
        parts += [F.lit(key).cast("bigint"), F.array(*[F.lit(v) for v in sorted(entries[key])])]
    return F.create_map(*parts)


def _in_window(day: Column, start: Column, window: int) -> Column:
    return (start <= day) & (day < start + F.lit(window))


def terminal_hits(schedule: Schedule, window: int = TERMINAL_WINDOW) -> Column:
    """Number of terminal compromises a row falls in (scenario 2)."""
    days = F.coalesce(F.try_element_at(_days_map(schedule.terminal_days), F.col("TERMINAL_ID")),
                      F.array().cast("array<int>"))
    return F.size(F.filter(days, lambda d: _in_window(F.col("TX_TIME_DAYS"), d, window)))


def _pool_days(schedule: Schedule, window: int) -> Column:
    """The pick days whose pool holds the row (scenario 3)."""
    days = F.coalesce(F.try_element_at(_days_map(schedule.customer_days), F.col("CUSTOMER_ID")),
                      F.array().cast("array<int>"))
    return F.filter(days, lambda d: _in_window(F.col("TX_TIME_DAYS"), d, window))


def pick_draw(day: Column, seed: int = DEFAULT_SEED) -> Column:
    return u("pick", day, F.col("TRANSACTION_ID"), seed=seed)


def pool_thresholds(tx: DataFrame, schedule: Schedule, window: int = CUSTOMER_WINDOW,
                    seed: int = DEFAULT_SEED) -> dict[int, tuple[float, int]]:
    """Per pick day, the largest (draw, ID) that is still picked: floor(n/3) picks.

    Only pool rows are read (a filter on the compromised cards), their exact
    repeats are dropped, and the k-th smallest draw is found per day.
    """
    if not schedule.customer_days:
        return {}
    pools = (
        tx.where(F.size(_pool_days(schedule, window)) > 0)
        .select("TRANSACTION_ID", F.explode(_pool_days(schedule, window)).alias("pool_day"))
        .distinct()
        .withColumn("_u", pick_draw(F.col("pool_day"), seed))
    )
    thr = kth_smallest(pools, ["pool_day"], "_u", "TRANSACTION_ID", lambda n: F.floor(n / 3))
    return {int(r["pool_day"]): (r["thr_order"], r["thr_tie"])
            for r in thr.collect() if r["thr_order"] is not None}


def customer_picks(schedule: Schedule, thresholds: dict[int, tuple[float, int]],
                   window: int = CUSTOMER_WINDOW, seed: int = DEFAULT_SEED) -> Column:
    """Number of pick days that picked the row (scenario 3)."""
    if not thresholds:
        return F.lit(0)
    thr_map = F.create_map(*[
        x for d in sorted(thresholds)
        for x in (F.lit(d), F.struct(F.lit(thresholds[d][0]).alias("o"),
                                     F.lit(thresholds[d][1]).cast("bigint").alias("t")))
    ])

    def picked(d: Column) -> Column:
        thr = F.try_element_at(thr_map, d)
        return at_or_below(pick_draw(d, seed), F.col("TRANSACTION_ID"), thr["o"], thr["t"])

    return F.size(F.filter(_pool_days(schedule, window), picked))


def inflate(amount: Column, times: Column, factor: int = INFLATION) -> Column:
    """Multiply an amount by ``factor`` once per pick, in sequence (null stays null)."""
    return F.when(times > 0, F.aggregate(
        F.sequence(F.lit(1), times), amount, lambda acc, _: acc * F.lit(float(factor))
    )).otherwise(amount)


def batch_days(tx: DataFrame) -> int:
    """Number of schedule days of a batch: its largest day offset (the last day is skipped)."""
    top = tx.agg(F.max("TX_TIME_DAYS").alias("d")).first()["d"]
    return int(top) if top is not None and top > 0 else 0


def label_flags(tx: DataFrame, terminal_ids: DataFrame, customer_ids: DataFrame,
                days: int | None = None, limit: float = AMOUNT_LIMIT,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct rows with s1 (amount rule), hits (terminal) and picks (card) columns."""
    days = batch_days(tx) if days is None else days
    schedule = Schedule.collect(compromise_schedule(terminal_ids, customer_ids, days, seed=seed))
    thresholds = pool_thresholds(tx, schedule, seed=seed)
    distinct = tx.distinct()
    return distinct.withColumns({
        "s1": F.when(F.col("TX_AMOUNT") > F.lit(limit), 1).otherwise(0),
        "hits": terminal_hits(schedule),
        "picks": customer_picks(schedule, thresholds, seed=seed),
    })


def label_transactions(tx: DataFrame, terminal_ids: DataFrame, customer_ids: DataFrame,
                       days: int | None = None, limit: float = AMOUNT_LIMIT,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """A labelled batch in the stored table's layout, inflated amounts included."""
    flags = label_flags(tx, terminal_ids, customer_ids, days, limit, seed)
    scenario = (F.when(F.col("picks") > 0, 3).when(F.col("hits") > 0, 2)
                .when(F.col("s1") == 1, 1).otherwise(0))
    labelled = flags.withColumns({
        "TX_FRAUD_SCENARIO": scenario,
        "TX_FRAUD": F.when(scenario > 0, 1).otherwise(0),
        "TX_AMOUNT": inflate(F.col("TX_AMOUNT"), F.col("picks")),
        "date": F.to_date("TX_DATETIME"),
    })
    return labelled.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRANSACTIONS.fields])


def scenario_counts(flags: DataFrame) -> DataFrame:
    """Rows newly flagged by each scenario in turn (1, then 2 not 1, then 3 not 1 or 2)."""
    s1 = F.col("s1") == 1
    s2 = F.col("hits") > 0
    s3 = F.col("picks") > 0
    counts = flags.agg(
        F.count_if(s1).alias("c1"),
        F.count_if(s2 & ~s1).alias("c2"),
        F.count_if(s3 & ~s1 & ~s2).alias("c3"),
    )
    return counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("scenario"), F.col("c1").alias("new_frauds")),
        F.struct(F.lit(2).alias("scenario"), F.col("c2").alias("new_frauds")),
        F.struct(F.lit(3).alias("scenario"), F.col("c3").alias("new_frauds")),
    )).alias("r")).select("r.*")
