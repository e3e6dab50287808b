"""Per-title report values: score cards, completion, engagement, filler share,
episode timelines and histograms, display fields, and catalogue roll-ups.

Everything here is either a projection of the title base (one row per title)
or an aggregation whose per-title work is combined map-side, so a title with
a huge episode list is no more expensive than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.labels import compact_count, fixed, month_year, or_missing
from reelhouse.functions.numeric import score_cents
from reelhouse.functions.ordering import with_positions_within
from reelhouse.functions.tags import genre_set, studio_set
from reelhouse.functions.text import display_title, series_key, synopsis_html
from reelhouse.operators.marts import TITLE_BASE_SQL

EPISODIC_TYPES = ("TV", "ONA")
ENGAGEMENT_LABELS = (("watching", "Watching"), ("completed", "Completed"), ("on_hold", "On Hold"),
                     ("dropped", "Dropped"), ("plan_to_watch", "Plan to Watch"))


def episodic_titles(descriptions: DataFrame) -> DataFrame:
    """Ids of titles whose media type is one of the episodic types."""
    return descriptions.filter(F.col("anime_type").isin(*EPISODIC_TYPES)).select("anime_id")


def episode_timeline(episodes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Scored episodes (score > 0, known filler flag) of episodic titles, labelled
    Canon or Filler; repeated rows kept."""
    eps = episodes.filter((F.col("score") > 0) & F.col("is_filler").isNotNull())
    return eps.join(episodic_titles(descriptions), "anime_id", "left_semi").select(
        "anime_id", "episode_id", "score",
        F.when(F.col("is_filler"), F.lit("Filler")).otherwise(F.lit("Canon")).alias("series"))


def completion_pct() -> F.Column:
    """completed / (completed + dropped) * 100 for finished titles, nulls as 0; null
    unless the status is 'Finished Airing' and the denominator is positive."""
    c = F.coalesce(F.col("completed"), F.lit(0))
    d = F.coalesce(F.col("dropped"), F.lit(0))
    return F.when((F.col("status") == "Finished Airing") & ((c + d) > 0), c / (c + d) * 100)


def completion_rate(base: DataFrame) -> DataFrame:
    return base.select("anime_id", completion_pct().alias("completion_pct"))


def title_scorecard(base: DataFrame) -> DataFrame:
    """Headline card values; unrounded (labels do the formatting)."""
    return base.select(
        "anime_id",
        F.coalesce(F.col("avg_episode_score"), F.col("score")).alias("card_score"),
        F.when(F.col("popularity_rank") != 0, F.col("popularity_rank")).alias("card_popularity"),
        F.col("watching").alias("card_watching"),
        F.col("total_episodes").alias("card_episodes"),
        completion_pct().alias("completion_pct"),
        F.when(F.col("best_episode_title") != "", F.col("best_episode_title")).alias("card_best_episode"),
    )


def engagement_breakdown(base: DataFrame) -> DataFrame:
    """Five viewer-status counts per title in long form (nulls as 0); titles with no
    positive count are left out."""
    vals = [F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c, _ in ENGAGEMENT_LABELS]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"), v.alias("users"))
                     for i, ((_, label), v) in enumerate(zip(ENGAGEMENT_LABELS, vals))])
    return base.filter(F.greatest(*vals) > 0).select("anime_id", F.inline(rows)) \
        .select("anime_id", F.col("position").cast("int"), "label", "users")


def filler_breakdown(base: DataFrame) -> DataFrame:
    """Canon and filler episode counts and shares for episodic titles that have episodes."""
    titles = base.filter(F.col("anime_type").isin(*EPISODIC_TYPES) & (F.col("total_episodes") > 0))
    filler = F.coalesce(F.col("filler_count"), F.lit(0))
    canon = F.greatest(F.col("total_episodes") - filler, F.lit(0))
    parts = F.array(F.struct(F.lit("Canon").alias("part"), canon.alias("episodes")),
                    F.struct(F.lit("Filler").alias("part"), filler.alias("episodes")))
    long = titles.select("anime_id", canon.alias("_canon"), filler.alias("_filler"), F.inline(parts))
    return long.select("anime_id", "part", F.col("episodes").cast("bigint"),
                       (F.col("episodes") / (F.col("_canon") + F.col("_filler")) * 100).alias("share_pct"))


def score_histogram(episodes: DataFrame, descriptions: DataFrame, bins: int = 15) -> DataFrame:
    """Per episodic title, counts of positive scores in ``bins`` equal bins over the
    title's own score range, and the mean of those scores.

    Scores are first counted per (title, score) in hundredths, which is exact and
    shrinks a long-running title to at most one row per distinct score before any
    per-title work; the range, mean and bin edges then come from that table.
    """
    per_score = episodes.filter(F.col("score") > 0).groupBy("anime_id", score_cents(F.col("score")).alias("cents")) \
        .agg(F.count(F.lit(1)).alias("n")).join(episodic_titles(descriptions), "anime_id", "left_semi")
    stats = per_score.groupBy("anime_id").agg(
        F.min("cents").alias("lo"), F.max("cents").alias("hi"),
        F.sum(F.col("cents") * F.col("n")).alias("total"), F.sum("n").alias("count"))
    joined = per_score.join(stats, "anime_id")
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor((F.col("cents") - F.col("lo")) * bins / width) + 1
    binned = joined.withColumn("bin", F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))))
    out = binned.groupBy("anime_id", "bin").agg(
        F.sum("n").alias("episodes"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.first("total").alias("total"), F.first("count").alias("count"))
    return out.select(
        "anime_id", F.col("bin").cast("int").alias("bin"),
        ((F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins) / 100.0).alias("bin_low"),
        F.col("episodes").cast("bigint").alias("episodes"),
        (F.col("total") / F.col("count") / 100.0).alias("mean_score"))


def display_fields(descriptions: DataFrame) -> DataFrame:
    """Display name (English title unless blank) and cleaned synopsis per title."""
    return descriptions.select("anime_id", display_title(F.col("title"), F.col("title_english")).alias("display_name"),
                               synopsis_html(F.col("synopsis")).alias("synopsis_html"))


def yearly_genre_summary(mart: DataFrame, from_year: int = 1990, to_year: int = 2026) -> DataFrame:
    """Titles, mean site score and audience per airing year and primary genre; the filter
    is on the title mart's partition column, so only those years are read."""
    sel = mart.filter(F.col("airing_year").between(from_year, to_year))
    return sel.groupBy("airing_year", "genre_1").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("score").alias("mean_score"),
        F.sum("total_users").alias("total_users"))


def series_keys(descriptions: DataFrame) -> DataFrame:
    return descriptions.select("anime_id", series_key(F.col("title")).alias("series_key"))


def franchise_rollup(base: DataFrame) -> DataFrame:
    """Titles rolled up to their series key: members, episodes, mean site score, first
    airing and the flagship (smallest positive popularity rank, then smallest id)."""
    keyed = base.withColumn("series_key", series_key(F.col("title")))
    ranked = F.col("popularity_rank") > 0
    flagship = F.min(F.struct((~ranked | F.col("popularity_rank").isNull()).alias("unranked"),
                              F.when(ranked, F.col("popularity_rank")).alias("rank"),
                              F.col("anime_id").alias("anime_id")))
    return keyed.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("titles"),
        F.coalesce(F.sum("total_episodes"), F.lit(0)).cast("bigint").alias("episodes"),
        F.avg("score").alias("mean_score"),
        F.min("airing_start").alias("first_aired"),
        flagship.anime_id.alias("flagship_id"))


def orphan_children_report(descriptions: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per child table, rows and distinct titles whose id has no description. Rows are counted
    per title before the join, so that a long-running title is one row there."""
    known = descriptions.select("anime_id").distinct()
    parts = []
    for name, child in children.items():
        orphans = child.groupBy("anime_id").agg(F.count(F.lit(1)).alias("n")).join(known, "anime_id", "left_anti")
        parts.append(orphans.agg(F.lit(name).alias("child_table"),
                                 F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
                                 F.count("anime_id").alias("orphan_titles")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def episode_key_conflicts(episodes: DataFrame) -> DataFrame:
    """Episode keys listed more than once: copies, distinct versions (null equals null),
    and whether the versions conflict."""
    version = F.struct(F.col("title"), F.col("score"), F.col("is_filler"))
    return episodes.groupBy("anime_id", "episode_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions")) \
        .filter(F.col("copies") > 1) \
        .withColumn("conflicting", F.col("versions") > 1)


def episode_score_quantiles_approx(episodes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of episode scores per title.

    ``percentile_approx`` keeps a bounded sketch per title and merges sketches
    map-side, so a very long-running title costs a fixed amount of memory; its
    rank error is at most about n / accuracy.
    """
    scored = episodes.filter(F.col("score").isNotNull())
    return scored.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile_approx("score", 0.5, accuracy).alias("p50"),
        F.percentile_approx("score", 0.9, accuracy).alias("p90"))


def metric_labels(scorecard: DataFrame, base: DataFrame) -> DataFrame:
    """Report labels per title card: score, popularity, watchers, episodes, month aired
    and completion; a missing value shows as an em dash (completion stays null)."""
    card = scorecard.join(base.select("anime_id", "airing_start"), "anime_id", "left")
    return card.select(
        "anime_id",
        or_missing(fixed(F.col("card_score"), 2)).alias("score_label"),
        or_missing(F.concat(F.lit("#"), F.col("card_popularity").cast("string"))).alias("popularity_label"),
        compact_count(F.col("card_watching")).alias("watching_label"),
        or_missing(F.col("card_episodes").cast("string")).alias("episodes_label"),
        or_missing(month_year(F.col("airing_start"))).alias("aired_label"),
        F.when(F.col("completion_pct").isNotNull(),
               F.concat(fixed(F.col("completion_pct"), 1), F.lit("%"))).alias("completion_label"),
    )


_BASE = "(" + TITLE_BASE_SQL + ")"

EPISODE_TIMELINE_SQL = """
SELECT e.anime_id, e.episode_id, e.score, CASE WHEN e.filler THEN 'Filler' ELSE 'Canon' END AS series
FROM episodes e
WHERE e.score > 0 AND e.filler IS NOT NULL
  AND e.anime_id IN (SELECT anime_id FROM title_descriptions WHERE anime_type IN ('TV', 'ONA'))
"""

_COMPLETION = """CASE WHEN status = 'Finished Airing' AND coalesce(completed, 0) + coalesce(dropped, 0) > 0
  THEN coalesce(completed, 0) / (coalesce(completed, 0) + coalesce(dropped, 0)) * 100 END"""

COMPLETION_RATE_SQL = f"SELECT anime_id, {_COMPLETION} AS completion_pct FROM {_BASE}"

TITLE_SCORECARD_SQL = f"""
SELECT anime_id, coalesce(avg_episode_score, score) AS card_score,
       CASE WHEN popularity_rank <> 0 THEN popularity_rank END AS card_popularity,
       watching AS card_watching, total_episodes AS card_episodes, {_COMPLETION} AS completion_pct,
       CASE WHEN best_episode_title <> '' THEN best_episode_title END AS card_best_episode
FROM {_BASE}
"""

ENGAGEMENT_BREAKDOWN_SQL = f"""
WITH b AS (SELECT anime_id, coalesce(watching, 0) AS w, coalesce(completed, 0) AS c, coalesce(on_hold, 0) AS h,
                  coalesce(dropped, 0) AS d, coalesce(plan_to_watch, 0) AS p FROM {_BASE})
SELECT anime_id, position::INTEGER AS position, label, users::BIGINT AS users FROM (
  SELECT anime_id, 1 AS position, 'Watching' AS label, w AS users FROM b WHERE greatest(w, c, h, d, p) > 0
  UNION ALL SELECT anime_id, 2, 'Completed', c FROM b WHERE greatest(w, c, h, d, p) > 0
  UNION ALL SELECT anime_id, 3, 'On Hold', h FROM b WHERE greatest(w, c, h, d, p) > 0
  UNION ALL SELECT anime_id, 4, 'Dropped', d FROM b WHERE greatest(w, c, h, d, p) > 0
  UNION ALL SELECT anime_id, 5, 'Plan to Watch', p FROM b WHERE greatest(w, c, h, d, p) > 0)
"""

FILLER_BREAKDOWN_SQL = f"""
WITH b AS (SELECT anime_id, greatest(total_episodes - coalesce(filler_count, 0), 0) AS canon,
                  coalesce(filler_count, 0) AS filler
           FROM {_BASE} WHERE anime_type IN ('TV', 'ONA') AND total_episodes > 0)
SELECT anime_id, 'Canon' AS part, canon::BIGINT AS episodes, canon / (canon + filler) * 100 AS share_pct FROM b
UNION ALL
SELECT anime_id, 'Filler', filler::BIGINT, filler / (canon + filler) * 100 FROM b
"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (
  SELECT e.anime_id, CAST(round(e.score * 100) AS BIGINT) AS c FROM episodes e
  WHERE e.score > 0 AND e.anime_id IN (SELECT anime_id FROM title_descriptions WHERE anime_type IN ('TV', 'ONA'))),
st AS (SELECT anime_id, min(c) AS lo, max(c) AS hi, sum(c) AS total, count(*) AS n FROM s GROUP BY anime_id),
b AS (SELECT s.anime_id, CASE WHEN hi = lo THEN 1 ELSE least(floor((c - lo) * 15 / (hi - lo)) + 1, 15) END AS bin,
             lo, hi, total, n FROM s JOIN st USING (anime_id))
SELECT anime_id, bin::INTEGER AS bin, (lo + (bin - 1) * (hi - lo) / 15) / 100.0 AS bin_low,
       count(*)::BIGINT AS episodes, total / n / 100.0 AS mean_score
FROM b GROUP BY anime_id, bin, lo, hi, total, n
"""

DISPLAY_FIELDS_SQL = """
SELECT anime_id,
       CASE WHEN title_english IS NULL OR regexp_replace(title_english, '^\\s+|\\s+$', '', 'g') = ''
            THEN title ELSE title_english END AS display_name,
       CASE WHEN synopsis IS NULL OR synopsis = '' THEN NULL ELSE
         replace(regexp_replace(regexp_replace(synopsis, '\\s*\\[Written by MAL Rewrite\\]\\s*', '', 'g'),
                                '^\\s+|\\s+$', '', 'g'), chr(10), '<br>') END AS synopsis_html
FROM title_descriptions
"""

YEARLY_GENRE_SUMMARY_SQL = f"""
SELECT CAST(year(timezone('UTC', airing_start)) AS INTEGER) AS airing_year, genre_1, count(*)::BIGINT AS titles,
       avg(score) AS mean_score, sum(total_users)::BIGINT AS total_users
FROM {_BASE} WHERE airing_start IS NOT NULL AND year(timezone('UTC', airing_start)) BETWEEN 1990 AND 2026
GROUP BY ALL
"""

ORPHAN_CHILDREN_REPORT_SQL = """
SELECT child_table, count(*) FILTER (WHERE anime_id IS NOT NULL)::BIGINT AS orphan_rows,
       count(DISTINCT anime_id)::BIGINT AS orphan_titles
FROM (
  SELECT 'title_statistics' AS child_table, NULL::BIGINT AS anime_id UNION ALL
  SELECT 'episodes', NULL UNION ALL SELECT 'title_characters', NULL UNION ALL SELECT 'title_vectors', NULL UNION ALL
  SELECT 'title_statistics', anime_id FROM title_statistics WHERE anime_id NOT IN (SELECT anime_id FROM title_descriptions)
  UNION ALL SELECT 'episodes', anime_id FROM episodes WHERE anime_id NOT IN (SELECT anime_id FROM title_descriptions)
  UNION ALL SELECT 'title_characters', anime_id FROM title_characters
            WHERE anime_id NOT IN (SELECT anime_id FROM title_descriptions)
  UNION ALL SELECT 'title_vectors', anime_id FROM title_vectors
            WHERE anime_id NOT IN (SELECT anime_id FROM title_descriptions))
GROUP BY child_table
"""

EPISODE_KEY_CONFLICTS_SQL = """
SELECT anime_id, episode_id, count(*)::BIGINT AS copies,
       count(DISTINCT (title, score, filler))::BIGINT AS versions,
       count(DISTINCT (title, score, filler)) > 1 AS conflicting
FROM episodes GROUP BY anime_id, episode_id HAVING count(*) > 1
"""


SERIES_KEY_SQL_EXPR = """regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(
    regexp_replace(regexp_replace(lower(title), '\\b\\d+(st|nd|rd|th)\\b', '', 'g'),
                   '\\b(season|part|chapter|the|movie)\\b', '', 'g'),
    '^([^:\\-–]*)', 1), '^\\s+|\\s+$', '', 'g'), '[^a-z0-9\\s]+$', ''), '\\s+\\d+$', ''),
    '^\\s+|\\s+$', '', 'g')"""

SERIES_KEY_SQL = f"SELECT anime_id, {SERIES_KEY_SQL_EXPR} AS series_key FROM title_descriptions"

FRANCHISE_ROLLUP_SQL = f"""
WITH b AS (SELECT *, {SERIES_KEY_SQL_EXPR} AS series_key FROM {_BASE})
SELECT series_key, count(*)::BIGINT AS titles, coalesce(sum(total_episodes), 0)::BIGINT AS episodes,
       avg(score) AS mean_score, min(airing_start) AS first_aired,
       arg_min(anime_id, (CASE WHEN popularity_rank > 0 THEN 0 ELSE 1 END,
                          CASE WHEN popularity_rank > 0 THEN popularity_rank END, anime_id)) AS flagship_id
FROM b GROUP BY series_key
"""


def studio_yearly_output(mart: DataFrame) -> DataFrame:
    """Productions per studio and airing year (UTC year of the airing start): each
    co-production counts for every studio it names; titles without a start date or a
    studio are left out. Studio names are split at commas and trimmed."""
    studios = mart.filter(F.col("airing_year").isNotNull()).select(
        "airing_year", "anime_id", F.explode(F.array_distinct(studio_set(F.col("studios")))).alias("studio"))
    return studios.filter(F.col("studio") != "").groupBy("studio", "airing_year").agg(
        F.count(F.lit(1)).alias("productions"))


def audience_score_distribution(statistics: DataFrame) -> DataFrame:
    """Audience votes per score bucket in long form with each title's weighted user score
    (sum of score x votes over sum of votes, from exact integer sums); buckets without
    votes data are left out, and titles without any votes get a null mean."""
    buckets = F.array(*[F.struct(F.lit(n).alias("bucket"), F.col(f"score_{n}_votes").alias("votes"),
                                 F.col(f"score_{n}_pct").alias("pct")) for n in schemas.SCORE_BUCKETS])
    long = statistics.select("anime_id", F.inline(buckets)).filter(F.col("votes").isNotNull())
    per_title = long.groupBy("anime_id").agg(
        F.sum(F.col("votes") * F.col("bucket")).alias("_weighted"), F.sum("votes").alias("_votes"))
    mean = F.when(F.col("_votes") > 0, F.col("_weighted") / F.col("_votes"))
    return long.join(per_title.select("anime_id", mean.alias("weighted_score")), "anime_id") \
        .select("anime_id", F.col("bucket").cast("int").alias("bucket"), F.col("votes").cast("bigint"), "pct",
                "weighted_score")


def genre_popularity(base: DataFrame) -> DataFrame:
    """Per genre carried in any genre slot: titles, their summed audience, and mean site
    score; a genre named twice by one title counts once."""
    genres = base.select("anime_id", "total_users", "score", F.explode(F.array_distinct(genre_set())).alias("genre"))
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"),
                                       F.sum("total_users").alias("total_users"), F.avg("score").alias("mean_score"))


STUDIO_YEARLY_OUTPUT_SQL = f"""
WITH m AS (SELECT anime_id, studios, CAST(year(timezone('UTC', airing_start)) AS INTEGER) AS airing_year
           FROM {_BASE} WHERE airing_start IS NOT NULL AND studios IS NOT NULL),
s AS (SELECT DISTINCT anime_id, airing_year, regexp_replace(p, '^\\s+|\\s+$', '', 'g') AS studio
      FROM m, unnest(string_split(studios, ',')) AS t(p))
SELECT studio, airing_year, count(*)::BIGINT AS productions FROM s WHERE studio <> '' GROUP BY ALL
"""

AUDIENCE_SCORE_DISTRIBUTION_SQL = """
WITH l AS (""" + " UNION ALL ".join(
    f"SELECT anime_id, {n} AS bucket, score_{n}_votes AS votes, score_{n}_pct AS pct FROM title_statistics "
    f"WHERE score_{n}_votes IS NOT NULL" for n in range(1, 11)) + """),
t AS (SELECT anime_id, CASE WHEN sum(votes) > 0 THEN sum(votes * bucket) / sum(votes) END AS weighted_score
      FROM l GROUP BY anime_id)
SELECT l.anime_id, l.bucket::INTEGER AS bucket, l.votes::BIGINT AS votes, l.pct, t.weighted_score
FROM l JOIN t USING (anime_id)
"""

GENRE_POPULARITY_SQL = f"""
WITH g AS (SELECT DISTINCT anime_id, total_users, score, unnest(
             list_filter([genre_1, genre_2, genre_3], lambda x: x IS NOT NULL)) AS genre FROM {_BASE})
SELECT genre, count(*)::BIGINT AS titles, sum(total_users)::BIGINT AS total_users, avg(score) AS mean_score
FROM g GROUP BY genre
"""


def episode_score_trend(episodes: DataFrame, window: int = 5) -> DataFrame:
    """Per title, the rolling mean of the last ``window`` scored episodes in episode order.

    Each (anime_id, episode_id) counts once, with its highest score; unscored episodes
    are left out. Positions come from :func:`with_positions_within`, and the rolling
    mean is computed by sending each score to the ``window`` positions it belongs to
    and averaging per (title, position); a long-running title is spread over many
    tasks instead of one ordered window.
    """
    scored = episodes.filter(F.col("score").isNotNull()).groupBy("anime_id", "episode_id") \
        .agg(F.max("score").alias("score"))
    placed = with_positions_within(scored, "anime_id", [F.col("episode_id")])
    spread = placed.select("anime_id", "score", F.explode(
        F.sequence(F.col("position"), F.col("position") + (window - 1))).alias("position"))
    rolled = spread.groupBy("anime_id", "position").agg(
        F.avg("score").alias("rolling_mean"), F.count(F.lit(1)).alias("window_size"))
    return placed.join(rolled, ["anime_id", "position"]).select(
        "anime_id", "position", "episode_id", "score", "rolling_mean", F.col("window_size").cast("int"))


EPISODE_SCORE_TREND_SQL = """
WITH s AS (SELECT anime_id, episode_id, max(score) AS score FROM episodes WHERE score IS NOT NULL
           GROUP BY anime_id, episode_id)
SELECT anime_id, row_number() OVER w AS position, episode_id, score,
       avg(score) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_mean,
       (count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))::INTEGER AS window_size
FROM s WINDOW w AS (PARTITION BY anime_id ORDER BY episode_id)
"""
