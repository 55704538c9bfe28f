"""Feature engineering for anomaly scoring.

The model sees, per scoring row, the amount, the sender's two balances, the
balance flag and one 0/1 indicator per transaction type. Types are the distinct upper-cased (untrimmed) values in ascending
code-point order; the first is the reference category and gets no indicator,
so a row of that type, like a row with no type, has all indicators at zero.

Every feature is standardized with its mean and *population* standard
deviation; a constant feature becomes 0. The category list and the moments
are small (one entry per type or feature) and travel to the executors as
literals, like a fitted encoder's vocabulary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import balance_anomaly_flag, normalize_type
from paysift.operators.enrich import scoring_rows
from paysift.operators.prefix import running_totals

BASE_FEATURES = ("amount", "oldbalanceOrg", "newbalanceOrig", "balance_anomaly_flag")
# Indicator arrays that are made once and sent to every executor hold so many entries together (64 MB).
READY_ENTRIES = 8_000_000


def type_counts(df: DataFrame) -> DataFrame:
    """Distinct non-NULL upper-cased types with their row counts."""
    t = normalize_type("type")
    return df.filter(t.isNotNull()).groupBy(t.alias("type")).agg(F.count(F.lit(1)).alias("tx_count"))


def type_values(df: DataFrame) -> DataFrame:
    """The category list: each type, its 1-based code-point rank, whether it is dropped, its rows.

    Ranks come from a distributed running count over the distinct types, so
    even a very long tail of unknown type codes is not ranked in one task.
    """
    counts = type_counts(df).withColumn("_one", F.lit(1))
    ranked = running_totals(counts, "type", ["_one"]).withColumn(
        "position", F.col("cum__one").cast("bigint")
    )
    return ranked.select("type", "position", (F.col("position") == 1).alias("dropped"), "tx_count")


def _category_counts(df: DataFrame) -> dict[str, int]:
    return dict([(r["type"], r["tx_count"]) for r in type_counts(df).orderBy("type").collect()][1:])


def categories(df: DataFrame) -> list[str]:
    """Indicator categories in order: distinct upper-cased types less the first."""
    return list(_category_counts(df))


def _indicators(cats: list[str], t: Column, absent: list[float], present: list[float]) -> Column:
    """``absent``, with the entry of the row's type replaced by that of ``present``.

    The type's position is looked up once, so the expression stays small however many types there are.
    """
    if not cats:
        return F.array().cast("array<double>")
    at = F.coalesce(F.array_position(F.lit(cats), t), F.lit(0)).cast("int")
    others = F.lit(absent)
    one = F.concat(
        F.slice(others, F.lit(1), at - 1),
        F.array(F.element_at(F.lit(present), at)),
        F.slice(others, at + 1, F.lit(len(cats))),
    )
    return F.when(at == 0, others).otherwise(one)


def one_hot_vector(cats: list[str], c: Column | str = "type") -> Column:
    """An array with 1.0 where the (already upper-cased) type equals each category, else 0.0."""
    t = F.col(c) if isinstance(c, str) else c
    return _indicators(cats, t, [0.0] * len(cats), [1.0] * len(cats))


def _with_ready(df: DataFrame, shares: dict[str, float], indicators: Column) -> DataFrame:
    """Add ``_ready``, the ``indicators`` of a row's type: looked up for common types, worked out for the others.

    An array has an entry per type, so making it anew for every row would take most of the time. ``shares`` says how
    common each type is; as many arrays are made ahead as fit into :data:`READY_ENTRIES`.
    """
    common = sorted(shares, key=lambda c: (-shares[c], c))[: READY_ENTRIES // max(1, len(shares))]
    types = df.sparkSession.createDataFrame([(c,) for c in common], "type string")
    ready = F.broadcast(types.withColumn("_made", indicators))
    return df.join(ready, "type", "left").select(*df.columns, F.coalesce("_made", indicators).alias("_ready"))


def one_hot_type(df: DataFrame, cats: list[str] | None = None) -> DataFrame:
    """Add ``type`` upper-cased and ``type_vector``, one entry per category."""
    shares = _category_counts(df) if cats is None else dict.fromkeys(cats, 0)
    out = df.withColumn("type", normalize_type("type"))
    return _with_ready(out, shares, one_hot_vector(list(shares))).withColumnRenamed("_ready", "type_vector")


def feature_names(cats: list[str]) -> list[str]:
    return list(BASE_FEATURES) + [f"type_{c}" for c in cats]


def raw_feature_vector(cats: list[str]) -> Column:
    """The unscaled feature array of an upper-cased row, in :func:`feature_names` order."""
    base = F.array(*[F.col(c).cast("double") for c in BASE_FEATURES])
    return F.concat(base, one_hot_vector(cats))


@dataclass
class FeatureSpace:
    """What standardization needs: the categories and each feature's mean and deviation."""

    categories: list[str]
    names: list[str]
    means: list[float]
    stddevs: list[float]
    rows: int

    def moments_frame(self, spark) -> DataFrame:
        data = [
            (name, i + 1, self.means[i], self.stddevs[i]) for i, name in enumerate(self.names)
        ]
        return spark.createDataFrame(data, "feature string, position bigint, mean double, stddev double")


def prepare_scoring_rows(df: DataFrame) -> DataFrame:
    """Scoring rows with ``type`` upper-cased and the exact balance flag."""
    rows = scoring_rows(df)
    return rows.withColumns(
        {"type": normalize_type("type"), "balance_anomaly_flag": balance_anomaly_flag()}
    )


def fit_feature_space(rows: DataFrame) -> FeatureSpace:
    """Means and population deviations of every feature over prepared scoring rows.

    One aggregate for the four base features; indicator moments follow from
    the per-type counts (an indicator with share p has mean p and deviation
    sqrt(p * (1 - p))).
    """
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in BASE_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in BASE_FEATURES],
    ).first()
    n = int(stats["n"])
    counts = {r["type"]: int(r["tx_count"]) for r in type_counts(rows).collect()}
    cats = sorted(counts)[1:]
    means = [stats[f"m_{c}"] for c in BASE_FEATURES]
    stds = [stats[f"s_{c}"] for c in BASE_FEATURES]
    for c in cats:
        p = counts[c] / n
        means.append(p)
        stds.append(math.sqrt(p * (1.0 - p)))
    means = [float(m) if m is not None else 0.0 for m in means]
    stds = [float(s) if s is not None else 0.0 for s in stds]
    return FeatureSpace(cats, feature_names(cats), means, stds, n)


def _z(x, mean: float, std: float):
    """``x`` (a number or column) less the mean, in deviations; 0 if there are none."""
    return (x - mean) / std if std else 0.0


def _numbers(space: FeatureSpace) -> list[Column]:
    """The standardized features that are not indicators."""
    scales = zip(space.means, space.stddevs)
    return [
        _z(F.col(c).cast("double"), *scale) if scale[1] else F.lit(0.0)
        for c, scale in zip(BASE_FEATURES, scales)
    ]


def indicator_values(space: FeatureSpace) -> tuple[list[float], list[float]]:
    """Each indicator's standardized value when it is not set, and when it is."""
    scales = list(zip(space.means, space.stddevs, strict=True))[len(BASE_FEATURES):]
    return [_z(0.0, *scale) for scale in scales], [_z(1.0, *scale) for scale in scales]


def standardize(rows: DataFrame, space: FeatureSpace, out_col: str = "features") -> DataFrame:
    """Add the standardized feature array to prepared scoring rows.

    Each feature becomes (x - mean) / stddev, or 0 where the deviation is 0. An indicator takes one of two constant
    values, so these are computed once for each type.
    """
    shares = dict(zip(space.categories, space.means[len(BASE_FEATURES):], strict=True))
    indicators = _indicators(space.categories, F.col("type"), *indicator_values(space))
    out = _with_ready(rows, shares, indicators)
    return out.withColumn(out_col, F.concat(F.array(*_numbers(space)), "_ready")).drop("_ready")


def standardize_compact(rows: DataFrame, space: FeatureSpace, out_col: str = "features") -> DataFrame:
    """Add the standardized numbers and, as the last entry, which indicator is set.

    At most one indicator of a row is set, so its size and cost do not depend on the number of types. Indicators are
    counted from the last one, and 0 is none: rows sort by these arrays as by the whole ones. :func:`indicator_values`
    has what each indicator is when set or not.
    """
    n = len(space.categories)
    places = [(c, float(n - i)) for i, c in enumerate(space.categories)]
    known = F.broadcast(rows.sparkSession.createDataFrame(places, "type string, _place double"))
    placed = rows.join(known, "type", "left").select(*rows.columns, "_place")
    return placed.withColumn(out_col, F.array(*_numbers(space), F.coalesce("_place", F.lit(0.0)))).drop("_place")


FEATURE_MOMENTS_SQL = """
WITH r AS (
  SELECT amount, oldbalanceOrg, newbalanceOrig, upper(type) AS t,
         CASE WHEN oldbalanceOrg - amount = newbalanceOrig THEN 0.0 ELSE 1.0 END AS flag
  FROM txn_feed
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL
    AND NOT isnan(oldbalanceOrg) AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
), cats AS (
  SELECT t, row_number() OVER (ORDER BY t) AS rk FROM (SELECT DISTINCT t FROM r WHERE t IS NOT NULL)
), ind AS (
  SELECT 'type_' || c.t AS feature, CAST(c.rk + 3 AS BIGINT) AS position,
         avg(CASE WHEN r.t = c.t THEN 1.0 ELSE 0.0 END) AS mean,
         stddev_pop(CASE WHEN r.t = c.t THEN 1.0 ELSE 0.0 END) AS stddev
  FROM cats c, r
  WHERE c.rk > 1
  GROUP BY c.t, c.rk
)
SELECT 'amount' AS feature, CAST(1 AS BIGINT) AS position, avg(amount) AS mean, stddev_pop(amount) AS stddev FROM r
UNION ALL SELECT 'oldbalanceOrg', 2, avg(oldbalanceOrg), stddev_pop(oldbalanceOrg) FROM r
UNION ALL SELECT 'newbalanceOrig', 3, avg(newbalanceOrig), stddev_pop(newbalanceOrig) FROM r
UNION ALL SELECT 'balance_anomaly_flag', 4, avg(flag), stddev_pop(flag) FROM r
UNION ALL SELECT feature, position, mean, stddev FROM ind
"""

TYPE_VALUES_SQL = """
SELECT type, CAST(row_number() OVER (ORDER BY type) AS BIGINT) AS position,
       row_number() OVER (ORDER BY type) = 1 AS dropped, CAST(tx_count AS BIGINT) AS tx_count
FROM (SELECT upper(type) AS type, count(*) AS tx_count FROM txn_feed WHERE type IS NOT NULL GROUP BY 1)
"""

ONE_HOT_TYPE_SQL = """
WITH cats AS (
  SELECT coalesce(list(t ORDER BY t), []) AS l
  FROM (SELECT DISTINCT upper(type) AS t FROM txn_feed WHERE type IS NOT NULL)
)
SELECT txn_id, batch_id, upper(type) AS type,
       CAST(list_transform(l[2:], lambda c: CASE WHEN upper(type) = c THEN 1.0 ELSE 0.0 END) AS DOUBLE[])
         AS type_vector
FROM txn_feed, cats
"""
