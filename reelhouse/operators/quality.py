"""Declared data-quality checks, evaluated in one aggregation per table.

Each check counts violating rows; a check passes when it counts none. Nulls
violate only ``not_null``. A table's checks are gathered into a single
``agg`` (one scan, partial aggregation map-side) and turned into long form
``(table, column, check, violations, passed)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.marts import EPISODE_AGG_SQL, MART_ANIME_SQL, MART_CHARACTERS_SQL, MART_EPISODES_SQL


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique, positive, non_negative or accepted_values."""
    kind: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()

    @property
    def label(self) -> str:
        return ",".join(self.columns)

    def violations(self) -> Column:
        cols = [F.col(c) for c in self.columns]
        if self.kind == "not_null":
            return F.count_if(cols[0].isNull())
        if self.kind == "unique":
            all_present = F.lit(True)
            for c in cols:
                all_present = all_present & c.isNotNull()
            return F.count_if(all_present) - F.count_distinct(*cols)
        if self.kind == "positive":
            return F.count_if(cols[0] <= 0)
        if self.kind == "non_negative":
            return F.count_if(cols[0] < 0)
        if self.kind == "accepted_values":
            return F.count_if(~cols[0].isin(*self.values))
        raise ValueError(f"unknown check kind {self.kind}")


def run_checks(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """``(table, column, check, violations, passed)`` for ``checks`` on ``df`` in one scan."""
    aggs = [chk.violations().cast("bigint").alias(f"_v{i}") for i, chk in enumerate(checks)]
    rows = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(chk.label).alias("column"),
                              F.lit(chk.kind).alias("check"), F.col(f"_v{i}").alias("violations"))
                     for i, chk in enumerate(checks)])
    return df.agg(*aggs).select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def _long_form(report: DataFrame, column_name: str = "column") -> DataFrame:
    return report.select("table", F.col("column").alias(column_name), "violations", "passed")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts for every column of every table given."""
    parts = [run_checks(df, name, [Check("not_null", (c,)) for c in df.columns]) for name, df in tables.items()]
    return _long_form(_union(parts))


def check_unique(entries: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows repeating a fully non-null key, per (table, key columns) entry."""
    parts = [run_checks(df, name, [Check("unique", tuple(keys))]) for name, df, keys in entries]
    return _long_form(_union(parts), "key")


def check_positive(entries: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    parts = [run_checks(df, name, [Check("positive", (c,)) for c in cols]) for name, df, cols in entries]
    return _long_form(_union(parts))


def check_non_negative(entries: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    parts = [run_checks(df, name, [Check("non_negative", (c,)) for c in cols]) for name, df, cols in entries]
    return _long_form(_union(parts))


def check_accepted_values(entries: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    parts = [run_checks(df, name, [Check("accepted_values", (col,), tuple(values))])
             for name, df, col, values in entries]
    return _long_form(_union(parts))


def check_statistics_consistency(statistics: DataFrame) -> DataFrame:
    """Statistics rows breaking a consistency rule: a negative counter, score
    percentages whose non-null sum is more than 1.0 away from 100 (summed as exact
    decimals), or a total below the sum of the five status counters."""
    counters = [F.col(c) for c in schemas.STATUS_COUNTERS + schemas.VOTE_COLUMNS]
    negative = F.lit(False)
    for c in counters:
        negative = negative | F.coalesce(c < 0, F.lit(False))
    pcts = [F.col(c).cast("decimal(24,8)") for c in schemas.PCT_COLUMNS]
    any_pct = F.lit(False)
    for p in pcts:
        any_pct = any_pct | p.isNotNull()
    pct_sum = sum((F.coalesce(p, F.lit(0).cast("decimal(24,8)")) for p in pcts), F.lit(0).cast("decimal(24,8)"))
    pct_off = any_pct & (F.abs(pct_sum - 100) > 1)
    statuses = sum((F.coalesce(F.col(c), F.lit(0)) for c in schemas.STATUS_COUNTERS[:5]), F.lit(0))
    short = F.coalesce(F.col("total") < statuses, F.lit(False))
    flagged = statistics.select("anime_id", negative.alias("negative_count"), pct_off.alias("pct_off"),
                                short.alias("total_short"))
    return flagged.filter(F.col("negative_count") | F.col("pct_off") | F.col("total_short"))


# Checks declared on the published tables.
EPISODE_AGG_CHECKS = (
    Check("not_null", ("anime_id",)), Check("not_null", ("total_episodes",)),
    Check("not_null", ("scored_episodes",)), Check("not_null", ("filler_count",)),
    Check("not_null", ("filler_pct",)), Check("unique", ("anime_id",)),
    Check("positive", ("total_episodes",)), Check("non_negative", ("scored_episodes",)),
    Check("non_negative", ("filler_count",)),
)
MART_ANIME_CHECKS = (
    Check("not_null", ("anime_id",)), Check("not_null", ("title",)), Check("unique", ("anime_id",)),
    Check("accepted_values", ("status",), schemas.ACCEPTED_STATUS),
    Check("accepted_values", ("anime_type",), schemas.ACCEPTED_TYPES),
)
MART_EPISODES_CHECKS = (
    Check("not_null", ("anime_id",)), Check("not_null", ("anime_title",)), Check("not_null", ("episode_id",)),
    Check("not_null", ("is_filler",)), Check("unique", ("episode_id",)),
)
MART_CHARACTERS_CHECKS = (
    Check("not_null", ("anime_id",)), Check("not_null", ("anime_title",)), Check("not_null", ("character_id",)),
    Check("not_null", ("name",)), Check("not_null", ("image_url",)), Check("unique", ("character_id",)),
)


def quality_report(episode_agg: DataFrame, mart_anime: DataFrame, mart_episodes: DataFrame,
                   mart_characters: DataFrame) -> DataFrame:
    """All declared checks of the episode aggregate and the three marts, one row per check."""
    parts = [run_checks(episode_agg, "int_episode_agg", EPISODE_AGG_CHECKS),
             run_checks(mart_anime, "mart_anime", MART_ANIME_CHECKS),
             run_checks(mart_episodes, "mart_episodes", MART_EPISODES_CHECKS),
             run_checks(mart_characters, "mart_characters", MART_CHARACTERS_CHECKS)]
    return _union(parts).select(F.col("table").alias("target"), "column", "check", "violations", "passed")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _not_null_sql(table: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT "
        f"AS violations FROM {table}" for c in columns)


def check_sql_with_passed(inner: str, column_name: str = "column") -> str:
    return (f"SELECT \"table\", \"column\" AS \"{column_name}\", violations, violations = 0 AS passed "
            f"FROM ({inner})")


CHECK_NOT_NULL_SQL = check_sql_with_passed(" UNION ALL ".join([
    _not_null_sql("title_descriptions", [n for n, _ in schemas.DESCRIPTION_FIELDS]),
    _not_null_sql("title_statistics", [n for n, _ in schemas.STATISTICS_FIELDS]),
    _not_null_sql("episodes", ["anime_id", "episode_id", "title", "score", "filler"]),
    _not_null_sql("title_characters", ["anime_id", "character_id", "name", "image_url"]),
]))


def _unique_sql(table: str, keys: Sequence[str]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT '{table}' AS \"table\", '{','.join(keys)}' AS \"column\", "
            f"(count(*) FILTER (WHERE {present}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} "
            f"FROM {table} WHERE {present})))::BIGINT AS violations FROM {table}")


UNIQUE_ENTRIES = (("title_descriptions", ("anime_id",)), ("title_statistics", ("anime_id",)),
                  ("episodes", ("anime_id", "episode_id")), ("episodes", ("episode_id",)),
                  ("title_characters", ("anime_id", "character_id")), ("title_characters", ("character_id",)))

CHECK_UNIQUE_SQL = check_sql_with_passed(" UNION ALL ".join(_unique_sql(t, k) for t, k in UNIQUE_ENTRIES), "key")

POSITIVE_ENTRIES = (("title_descriptions", ("score", "rank", "popularity")), ("episodes", ("score", "episode_id")))

CHECK_POSITIVE_SQL = check_sql_with_passed(" UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE {c} <= 0)::BIGINT AS violations FROM {t}"
    for t, cols in POSITIVE_ENTRIES for c in cols))

NON_NEGATIVE_COLUMNS = schemas.STATUS_COUNTERS + schemas.VOTE_COLUMNS

CHECK_NON_NEGATIVE_SQL = check_sql_with_passed(" UNION ALL ".join(
    f"SELECT 'title_statistics' AS \"table\", '{c}' AS \"column\", "
    f"count(*) FILTER (WHERE {c} < 0)::BIGINT AS violations FROM title_statistics" for c in NON_NEGATIVE_COLUMNS))

CHECK_ACCEPTED_VALUES_SQL = check_sql_with_passed(
    "SELECT 'title_descriptions' AS \"table\", 'status' AS \"column\", count(*) FILTER (WHERE status NOT IN ("
    + ", ".join(f"'{v}'" for v in schemas.ACCEPTED_STATUS) + "))::BIGINT AS violations FROM title_descriptions "
    "UNION ALL SELECT 'title_descriptions', 'anime_type', count(*) FILTER (WHERE anime_type NOT IN ("
    + ", ".join(f"'{v}'" for v in schemas.ACCEPTED_TYPES) + "))::BIGINT FROM title_descriptions")

CHECK_STATISTICS_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT anime_id,
         coalesce(""" + " OR ".join(f"{c} < 0" for c in NON_NEGATIVE_COLUMNS) + """, FALSE) AS negative_count,
         (""" + " OR ".join(f"{c} IS NOT NULL" for c in schemas.PCT_COLUMNS) + """)
           AND abs(""" + " + ".join(f"coalesce({c}::DECIMAL(24,8), 0)" for c in schemas.PCT_COLUMNS) + """ - 100) > 1
           AS pct_off,
         coalesce(total < """ + " + ".join(f"coalesce({c}, 0)" for c in schemas.STATUS_COUNTERS[:5]) + """, FALSE)
           AS total_short
  FROM title_statistics)
WHERE negative_count OR pct_off OR total_short
"""


def _report_sql(target: str, source: str, checks: Sequence[Check]) -> str:
    parts = []
    for chk in checks:
        col = chk.columns[0]
        if chk.kind == "not_null":
            v = f"count(*) FILTER (WHERE {col} IS NULL)"
        elif chk.kind == "unique":
            v = (f"count(*) FILTER (WHERE {col} IS NOT NULL) - count(DISTINCT {col})")
        elif chk.kind == "positive":
            v = f"count(*) FILTER (WHERE {col} <= 0)"
        elif chk.kind == "non_negative":
            v = f"count(*) FILTER (WHERE {col} < 0)"
        else:
            values = ", ".join(f"'{x}'" for x in chk.values)
            v = f"count(*) FILTER (WHERE {col} NOT IN ({values}))"
        parts.append(f"SELECT '{target}' AS target, '{chk.label}' AS \"column\", '{chk.kind}' AS \"check\", "
                     f"({v})::BIGINT AS violations FROM {source}")
    return " UNION ALL ".join(parts)


def quality_report_sql(episode_agg_sql: str, mart_anime_sql: str, mart_episodes_sql: str,
                       mart_characters_sql: str) -> str:
    """DuckDB SQL of :func:`quality_report` over SQL definitions of its four inputs."""
    body = " UNION ALL ".join([
        _report_sql("int_episode_agg", "agg", EPISODE_AGG_CHECKS), _report_sql("mart_anime", "ma", MART_ANIME_CHECKS),
        _report_sql("mart_episodes", "me", MART_EPISODES_CHECKS),
        _report_sql("mart_characters", "mc", MART_CHARACTERS_CHECKS)])
    return (f"WITH agg AS ({episode_agg_sql}), ma AS ({mart_anime_sql}), me AS ({mart_episodes_sql}), "
            f"mc AS ({mart_characters_sql}) SELECT *, violations = 0 AS passed FROM ({body})")


QUALITY_REPORT_SQL = quality_report_sql(EPISODE_AGG_SQL, MART_ANIME_SQL, MART_EPISODES_SQL, MART_CHARACTERS_SQL)
