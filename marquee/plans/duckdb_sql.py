"""Reference SQL for DuckDB, stating what each report returns.

The tests run these statements over the same Parquet tables, registered as
views under their table names, and compare the results with the Spark jobs.
Every statement starts with ``STAR_CTES``, which restates the star models,
the filtered fact and the wide view in DuckDB's dialect.
"""

from __future__ import annotations

# Leading or trailing Unicode white space, as RE2 classes.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(x: str) -> str:
    return f"(nullif({_trim(x)}, '') IS NULL)"


def _fill(x: str, default: str) -> str:
    return f"coalesce(nullif({_trim(x)}, ''), '{default}')"


_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
_DATE_RE = "^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"


def _parse_date(x: str) -> str:
    t = _trim(x)
    name = f"lower(regexp_extract({t}, '{_DATE_RE}', 1))"
    cases = " ".join(
        f"WHEN {name} IN ('{m}', '{m[:3]}') THEN '{i:02d}'" for i, m in enumerate(_MONTHS, start=1)
    )
    month = f"(CASE {cases} END)"
    day = f"lpad(regexp_extract({t}, '{_DATE_RE}', 2), 2, '0')"
    year = f"regexp_extract({t}, '{_DATE_RE}', 3)"
    return (
        f"(CASE WHEN regexp_matches({t}, '{_DATE_RE}') AND {month} IS NOT NULL "
        f"THEN try_cast({year} || '-' || {month} || '-' || {day} AS DATE) END)"
    )


def _split_trim(x: str) -> str:
    return f"list_transform(string_split({x}, ','), lambda t: {_trim('t')})"


STAR_CTES = f"""
WITH
fact AS (
  SELECT show_id, type, duration, CAST(release_year AS BIGINT) AS release_year,
         {_parse_date('date_added')} AS date_added
  FROM raw_titles),
titles AS (
  SELECT show_id, {_trim('title')} AS title, {_fill('director', 'Unknown')} AS director,
         {_trim('description')} AS description
  FROM raw_titles WHERE NOT {_blank('title')}),
ratings AS (SELECT show_id, {_fill('rating', 'Unknown')} AS rating FROM raw_titles),
countries AS (
  SELECT show_id, country FROM (
    SELECT show_id, unnest(CASE WHEN {_blank('country')} THEN ['International']
      ELSE list_filter({_split_trim('country')}, lambda t: t <> '') END) AS country
    FROM raw_titles)),
genres AS (
  SELECT show_id, unnest({_split_trim('listed_in')}) AS genre
  FROM raw_titles WHERE listed_in IS NOT NULL),
credits AS (
  SELECT show_id, cast_name FROM (
    SELECT show_id, unnest(list_filter({_split_trim('"cast"')}, lambda t: t <> '')) AS cast_name
    FROM raw_titles WHERE NOT {_blank('"cast"')})),
fact_f AS (
  SELECT *, CAST(year(date_added) AS BIGINT) AS year_added
  FROM fact WHERE type IS NOT NULL AND release_year IS NOT NULL),
wide AS (
  SELECT f.show_id, f.type AS show_type, t.title, t.director, f.release_year, f.date_added,
         r.rating, f.duration, c.countries, g.genres, k.cast_members
  FROM fact f
  LEFT JOIN titles t ON f.show_id = t.show_id
  LEFT JOIN ratings r ON f.show_id = r.show_id
  LEFT JOIN (SELECT show_id, string_agg(DISTINCT country, ', ' ORDER BY country) AS countries
             FROM countries GROUP BY show_id) c ON f.show_id = c.show_id
  LEFT JOIN (SELECT show_id, string_agg(DISTINCT genre, ', ' ORDER BY genre) AS genres
             FROM genres GROUP BY show_id) g ON f.show_id = g.show_id
  LEFT JOIN (SELECT show_id, string_agg(DISTINCT cast_name, ', ' ORDER BY cast_name) AS cast_members
             FROM credits GROUP BY show_id) k ON f.show_id = k.show_id),
dated AS (
  SELECT *, CAST(year(date_added) AS BIGINT) AS year_added FROM wide WHERE date_added IS NOT NULL)
"""

FACT_TITLES_SQL = STAR_CTES + "SELECT * FROM fact"
DIM_TITLE_SQL = STAR_CTES + "SELECT * FROM titles"
DIM_RATING_SQL = STAR_CTES + "SELECT * FROM ratings"
BRIDGE_COUNTRY_SQL = STAR_CTES + "SELECT * FROM countries"
BRIDGE_GENRE_SQL = STAR_CTES + "SELECT * FROM genres"
BRIDGE_CAST_SQL = STAR_CTES + "SELECT * FROM credits"
PUBLISH_WIDE_VIEW_SQL = STAR_CTES + "SELECT * FROM wide"
FILTER_FACT_SQL = STAR_CTES + "SELECT show_id, type, duration, release_year, date_added FROM fact_f"

ADDITIONS_BY_YEAR_TYPE_SQL = STAR_CTES + """
SELECT year_added, show_type AS type, count(*) AS n FROM dated
WHERE show_type IS NOT NULL GROUP BY ALL"""

ADDITIONS_PIVOT_SQL = STAR_CTES + """
SELECT year_added, count(*) FILTER (WHERE type = 'Movie') AS movie,
       count(*) FILTER (WHERE type = 'TV Show') AS tv_show
FROM fact_f WHERE year_added IS NOT NULL GROUP BY year_added"""

RELEASES_BY_YEAR_TYPE_SQL = STAR_CTES + """
SELECT release_year, show_type AS type, count(*) AS n FROM dated
WHERE release_year IS NOT NULL AND show_type IS NOT NULL GROUP BY ALL"""

RELEASES_OVER_TIME_SQL = STAR_CTES + """
SELECT release_year, count(*) AS titles_released FROM wide
WHERE show_type IS NOT NULL AND genres IS NOT NULL AND release_year IS NOT NULL GROUP BY ALL"""

TYPE_SHARE_SQL = STAR_CTES + """
SELECT type, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM fact_f GROUP BY type"""

CUMULATIVE_GROWTH_SQL = STAR_CTES + """
SELECT year_added, count(*) AS additions,
       CAST(sum(count(*)) OVER (ORDER BY year_added) AS BIGINT) AS cumulative
FROM fact_f WHERE year_added IS NOT NULL GROUP BY year_added"""

CATALOG_KPIS_SQL = STAR_CTES + """
SELECT (SELECT count(*) FROM fact_f) AS titles,
       (SELECT count(*) FROM fact_f WHERE type = 'Movie') AS movies,
       (SELECT count(*) FROM fact_f WHERE type = 'TV Show') AS tv_shows,
       (SELECT count(DISTINCT country) FROM countries WHERE show_id IN (SELECT show_id FROM fact_f)) AS countries,
       (SELECT count(DISTINCT genre) FROM genres WHERE show_id IN (SELECT show_id FROM fact_f)) AS genres,
       (SELECT count(DISTINCT director) FROM titles WHERE show_id IN (SELECT show_id FROM fact_f)) AS directors"""

FACET_VALUES_SQL = STAR_CTES + f"""
SELECT DISTINCT facet, value FROM (
  SELECT 'type' AS facet, show_type AS value FROM wide
  UNION ALL SELECT 'genre', unnest({_split_trim('genres')}) FROM wide
  UNION ALL SELECT 'rating', rating FROM wide
  UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR) FROM wide)
WHERE value IS NOT NULL"""

YEAR_BOUNDS_SQL = STAR_CTES + """
SELECT 'year_added' AS facet, min(year_added) AS min_year, max(year_added) AS max_year FROM dated
UNION ALL
SELECT 'release_year', min(release_year), max(release_year) FROM fact"""

CATALOG_LISTING_SQL = STAR_CTES + """
SELECT show_id, title, show_type AS type, release_year, rating, duration, countries, genres
FROM wide WHERE show_type IS NOT NULL AND genres IS NOT NULL"""

PICKED_RATING_COUNTS_SQL = STAR_CTES + """
SELECT rating, count(*) AS n FROM wide
WHERE show_type IS NOT NULL AND genres IS NOT NULL AND rating IS NOT NULL GROUP BY rating"""

FACT_WITH_DIMS_SQL = STAR_CTES + """
SELECT f.show_id, f.type, f.duration, f.release_year, f.date_added, r.rating, t.title, t.director
FROM fact_f f LEFT JOIN ratings r ON f.show_id = r.show_id LEFT JOIN titles t ON f.show_id = t.show_id"""

ENRICH_FACT_SQL = STAR_CTES + f"""
SELECT show_id, type, duration, release_year, date_added,
       try_cast(nullif(regexp_extract(duration, '([0-9]+)', 1), '') AS DOUBLE) AS duration_value,
       {_trim("regexp_replace(duration, '[0-9]', '', 'g')")} AS duration_unit,
       CAST(year(date_added) AS BIGINT) AS year_added, CAST(month(date_added) AS BIGINT) AS month_added
FROM fact"""

ADDED_VS_RELEASED_SQL = STAR_CTES + """
, b AS (SELECT min(year_added) AS lo, max(year_added) AS hi FROM dated)
SELECT year_added AS year, show_type AS type, count(*) AS n, show_type || 's Added (Platform Year)' AS metric
FROM dated WHERE show_type IS NOT NULL GROUP BY ALL
UNION ALL
SELECT release_year, show_type, count(*), show_type || 's Released (Original Year)'
FROM dated, b WHERE show_type IS NOT NULL AND release_year BETWEEN b.lo AND b.hi GROUP BY ALL"""

TOP_COUNTRIES_SQL = STAR_CTES + """
SELECT c.country, count(*) AS n FROM countries c JOIN fact_f f ON c.show_id = f.show_id
GROUP BY c.country ORDER BY n DESC, c.country LIMIT 15"""

COUNTRY_TYPE_SPLIT_SQL = STAR_CTES + """
SELECT c.country, count(*) FILTER (WHERE f.type = 'Movie') AS movie,
       count(*) FILTER (WHERE f.type = 'TV Show') AS tv_show, count(*) AS total
FROM countries c JOIN fact_f f ON c.show_id = f.show_id
GROUP BY c.country ORDER BY total DESC, c.country LIMIT 15"""

COUNTRY_YEAR_GRID_SQL = STAR_CTES + """
, cells AS (SELECT c.country, f.year_added, count(*) AS n FROM countries c JOIN fact_f f ON c.show_id = f.show_id
            WHERE f.year_added IS NOT NULL GROUP BY ALL),
top AS (SELECT country FROM cells GROUP BY country ORDER BY sum(n) DESC, country LIMIT 12),
years AS (SELECT DISTINCT year_added FROM cells WHERE country IN (SELECT country FROM top))
SELECT t.country, y.year_added, coalesce(c.n, 0) AS n
FROM top t CROSS JOIN years y LEFT JOIN cells c ON c.country = t.country AND c.year_added = y.year_added"""

TOP_COUNTRIES_PER_TYPE_SQL = STAR_CTES + f"""
, pieces AS (SELECT show_type AS type, unnest({_split_trim('countries')}) AS country FROM dated
             WHERE show_type IN ('Movie', 'TV Show') AND countries IS NOT NULL),
counts AS (SELECT type, country, count(*) AS n FROM pieces GROUP BY ALL)
SELECT * FROM (SELECT type, country, n,
  row_number() OVER (PARTITION BY type ORDER BY n DESC, country) AS rank FROM counts) WHERE rank <= 10"""

LEADING_COUNTRIES_SQL = STAR_CTES + """
, pieces AS (SELECT show_type AS type, unnest(string_split(countries, ', ')) AS country FROM dated
             WHERE show_type IS NOT NULL AND countries IS NOT NULL),
counts AS (SELECT country, type, count(*) AS titles_count FROM pieces GROUP BY ALL),
lead AS (SELECT country FROM (SELECT country FROM counts WHERE type = 'Movie' ORDER BY titles_count DESC, country LIMIT 10)
         UNION SELECT country FROM (SELECT country FROM counts WHERE type = 'TV Show' ORDER BY titles_count DESC, country LIMIT 10))
SELECT country, type, titles_count, sum(titles_count) OVER (PARTITION BY country) AS total
FROM counts WHERE country IN (SELECT country FROM lead)"""

EXPLODE_TITLE_LISTS_SQL = STAR_CTES + """
SELECT show_id, show_type, date_added, country, unnest(string_split(genres, ', ')) AS genre FROM (
  SELECT show_id, show_type, date_added, genres, unnest(string_split(countries, ', ')) AS country
  FROM wide WHERE countries IS NOT NULL AND genres IS NOT NULL)"""

COUNTRY_GENRE_SHARE_SQL = STAR_CTES + """
, pairs AS (SELECT country, unnest(string_split(genres, ', ')) AS genre FROM (
    SELECT genres, unnest(string_split(countries, ', ')) AS country FROM dated
    WHERE countries IS NOT NULL AND genres IS NOT NULL)),
cells AS (SELECT country, genre, count(*) AS n FROM pairs GROUP BY ALL),
tc AS (SELECT country FROM cells GROUP BY country ORDER BY sum(n) DESC, country LIMIT 10),
tg AS (SELECT genre FROM cells GROUP BY genre ORDER BY sum(n) DESC, genre LIMIT 10),
kept AS (SELECT * FROM cells WHERE country IN (SELECT country FROM tc) AND genre IN (SELECT genre FROM tg)),
grid AS (SELECT c.country, g.genre, coalesce(k.n, 0) AS n
         FROM (SELECT DISTINCT country FROM kept) c CROSS JOIN (SELECT DISTINCT genre FROM kept) g
         LEFT JOIN kept k ON k.country = c.country AND k.genre = g.genre)
SELECT country, genre, 100.0 * n / sum(n) OVER (PARTITION BY country) AS pct FROM grid"""

TOP_DIRECTORS_SQL = STAR_CTES + """
SELECT director, n, row_number() OVER (ORDER BY n DESC, director) <= 3 AS is_top3 FROM (
  SELECT t.director, count(*) AS n FROM titles t JOIN fact_f f ON t.show_id = f.show_id
  GROUP BY t.director ORDER BY n DESC, t.director LIMIT 20)"""

DIRECTOR_YEAR_GRID_SQL = STAR_CTES + """
, pairs AS (SELECT t.director, f.year_added FROM titles t JOIN fact_f f ON t.show_id = f.show_id),
top AS (SELECT director FROM pairs GROUP BY director ORDER BY count(*) DESC, director LIMIT 10),
cells AS (SELECT director, year_added, count(*) AS n FROM pairs
          WHERE year_added IS NOT NULL AND director IN (SELECT director FROM top) GROUP BY ALL)
SELECT d.director, y.year_added, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT director FROM cells) d CROSS JOIN (SELECT DISTINCT year_added FROM cells) y
LEFT JOIN cells c ON c.director = d.director AND c.year_added = y.year_added"""

DIRECTOR_REPEAT_RATE_SQL = STAR_CTES + """
SELECT 100.0 * avg(CASE WHEN n > 1 THEN 1.0 ELSE 0.0 END) AS pct FROM (
  SELECT t.director, count(*) AS n FROM titles t JOIN fact_f f ON t.show_id = f.show_id GROUP BY t.director)"""

DIRECTOR_DEBUTS_SQL = STAR_CTES + """
SELECT year_added, count(*) AS new_directors FROM (
  SELECT t.director, min(f.year_added) AS year_added FROM titles t JOIN fact_f f ON t.show_id = f.show_id
  WHERE f.year_added IS NOT NULL GROUP BY t.director) GROUP BY year_added"""

DIRECTOR_NEW_VS_RETURNING_SQL = STAR_CTES + """
, credits_y AS (SELECT year_added, unnest(string_split(director, ', ')) AS name FROM dated WHERE director IS NOT NULL),
debut AS (SELECT name, min(year_added) AS debut FROM credits_y GROUP BY name),
st AS (SELECT c.year_added, CASE WHEN c.year_added = d.debut THEN 'New Director' ELSE 'Returning Director' END AS talent_status
       FROM credits_y c JOIN debut d ON c.name = d.name)
SELECT year_added, talent_status, additions_count,
       100.0 * additions_count / sum(additions_count) OVER (PARTITION BY year_added) AS pct
FROM (SELECT year_added, talent_status, count(*) AS additions_count FROM st GROUP BY ALL)"""

TOP_GENRES_SQL = STAR_CTES + """
SELECT genre, count(*) AS n FROM genres WHERE show_id IN (SELECT show_id FROM fact_f)
GROUP BY genre ORDER BY n DESC, genre LIMIT 15"""

RATING_DISTRIBUTION_SQL = STAR_CTES + """
SELECT rating, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ratings WHERE show_id IN (SELECT show_id FROM fact_f) GROUP BY rating"""

GENRE_RATING_GRID_SQL = STAR_CTES + """
, g AS (SELECT * FROM genres WHERE show_id IN (SELECT show_id FROM fact_f)),
r AS (SELECT * FROM ratings WHERE show_id IN (SELECT show_id FROM fact_f)),
pairs AS (SELECT g.genre, r.rating FROM g JOIN r ON g.show_id = r.show_id),
tg AS (SELECT genre FROM pairs GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 12),
tr AS (SELECT rating FROM pairs GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 8),
cells AS (SELECT genre, rating, count(*) AS n FROM pairs
          WHERE genre IN (SELECT genre FROM tg) AND rating IN (SELECT rating FROM tr) GROUP BY ALL)
SELECT x.genre, y.rating, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT genre FROM cells) x CROSS JOIN tr y
LEFT JOIN cells c ON c.genre = x.genre AND c.rating = y.rating"""

GENRE_TREND_SQL = STAR_CTES + """
, pairs AS (SELECT g.genre, f.year_added FROM genres g JOIN fact_f f ON g.show_id = f.show_id
            WHERE f.year_added IS NOT NULL),
top AS (SELECT genre FROM pairs GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 5),
cells AS (SELECT year_added, genre, count(*) AS n FROM pairs WHERE genre IN (SELECT genre FROM top) GROUP BY ALL)
SELECT y.year_added, t.genre, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT year_added FROM cells) y CROSS JOIN top t
LEFT JOIN cells c ON c.genre = t.genre AND c.year_added = y.year_added"""

_GAPS = """
, gaps AS (SELECT show_id, type, year_added, release_year, year_added - release_year AS gap_years,
    CASE WHEN year_added - release_year < 1 THEN '<1yr' WHEN year_added - release_year < 2 THEN '1yr'
         WHEN year_added - release_year < 3 THEN '2yr' WHEN year_added - release_year < 5 THEN '3-4yr'
         WHEN year_added - release_year < 8 THEN '5-7yr' WHEN year_added - release_year < 12 THEN '8-11yr'
         WHEN year_added - release_year < 20 THEN '12-19yr' WHEN year_added - release_year < 100 THEN '20yr+' END AS gap_bin
  FROM fact_f WHERE year_added - release_year >= 0)
"""

RELEASE_GAPS_SQL = STAR_CTES + _GAPS + "SELECT * FROM gaps"

GAP_BINS_BY_TYPE_SQL = STAR_CTES + _GAPS + """
SELECT gap_bin, count(*) FILTER (WHERE type = 'Movie') AS movie,
       count(*) FILTER (WHERE type = 'TV Show') AS tv_show, count(*) AS total
FROM gaps WHERE gap_bin IS NOT NULL GROUP BY gap_bin"""

AVG_GAP_BY_YEAR_TYPE_SQL = STAR_CTES + _GAPS + """
SELECT year_added, type, avg(gap_years) AS avg_gap FROM gaps GROUP BY ALL"""

GAP_YEAR_GRID_SQL = STAR_CTES + _GAPS + """
, cells AS (SELECT gap_bin, year_added, count(*) AS n FROM gaps WHERE gap_bin IS NOT NULL GROUP BY ALL)
SELECT b.gap_bin, y.year_added, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT gap_bin FROM cells) b CROSS JOIN (SELECT DISTINCT year_added FROM cells) y
LEFT JOIN cells c ON c.gap_bin = b.gap_bin AND c.year_added = y.year_added"""

GAP_SUMMARY_SQL = STAR_CTES + _GAPS + """
SELECT median(CAST(gap_years AS DOUBLE)) AS median_gap,
       100.0 * avg(CASE WHEN gap_years < 1 THEN 1.0 ELSE 0.0 END) AS pct_fresh,
       100.0 * avg(CASE WHEN gap_years >= 5 THEN 1.0 ELSE 0.0 END) AS pct_library
FROM gaps"""

_TV = """
, tv AS (SELECT show_id, year_added,
    coalesce(try_cast(nullif(regexp_extract(duration, '([0-9]+)', 1), '') AS BIGINT), 1) AS seasons
  FROM fact_f WHERE type = 'TV Show'),
tvg AS (SELECT *, CASE WHEN seasons > 0 AND seasons <= 1 THEN '1 Season' WHEN seasons > 1 AND seasons <= 2 THEN '2 Seasons'
    WHEN seasons > 2 AND seasons <= 3 THEN '3 Seasons' WHEN seasons > 3 AND seasons <= 100 THEN '4+ Seasons' END AS season_group
  FROM tv)
"""

TV_SEASONS_SQL = STAR_CTES + _TV + "SELECT show_id, year_added, seasons, season_group FROM tvg"

SEASON_DISTRIBUTION_SQL = STAR_CTES + _TV + """
SELECT seasons, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM tvg GROUP BY seasons"""

SEASON_GROUP_TREND_SQL = STAR_CTES + _TV + """
, rows_w AS (SELECT t.year_added, t.season_group, coalesce(tc.c, 1) AS w FROM tvg t
  LEFT JOIN (SELECT show_id, count(*) AS c FROM titles GROUP BY show_id) tc ON t.show_id = tc.show_id
  WHERE t.year_added IS NOT NULL AND t.season_group IS NOT NULL),
cells AS (SELECT year_added, season_group, sum(w) AS n FROM rows_w GROUP BY ALL)
SELECT y.year_added, g.season_group, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT year_added FROM cells) y CROSS JOIN (SELECT DISTINCT season_group FROM cells) g
LEFT JOIN cells c ON c.year_added = y.year_added AND c.season_group = g.season_group"""

SEASON_GENRE_GRID_SQL = STAR_CTES + _TV + """
, pairs AS (SELECT g.genre, t.seasons FROM tvg t JOIN genres g ON t.show_id = g.show_id),
top AS (SELECT genre FROM pairs GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10),
cells AS (SELECT genre, seasons, count(*) AS n FROM pairs WHERE genre IN (SELECT genre FROM top) GROUP BY ALL)
SELECT t.genre, s.seasons, coalesce(c.n, 0) AS n
FROM top t CROSS JOIN (SELECT DISTINCT seasons FROM cells) s
LEFT JOIN cells c ON c.genre = t.genre AND c.seasons = s.seasons
WHERE s.seasons <= 8"""

SEASON_SUMMARY_SQL = STAR_CTES + _TV + """
SELECT 100.0 * avg(CASE WHEN seasons = 1 THEN 1.0 ELSE 0.0 END) AS pct_single,
       100.0 * avg(CASE WHEN seasons >= 3 THEN 1.0 ELSE 0.0 END) AS pct_3plus,
       max(seasons) AS max_seasons FROM tvg"""

FIRST_SEASON_COUNTS_SQL = STAR_CTES + """
SELECT seasons, count(*) AS tv_show_count FROM (
  SELECT try_cast(nullif(regexp_extract(duration, '([0-9]+)', 1), '') AS BIGINT) AS seasons
  FROM dated WHERE lower(show_type) = 'tv show') WHERE seasons IS NOT NULL
GROUP BY seasons ORDER BY seasons LIMIT 5"""

CHECK_UNIQUE_SHOW_ID_SQL = STAR_CTES + """
SELECT show_id AS value, count(*) AS n FROM fact WHERE show_id IS NOT NULL GROUP BY show_id HAVING count(*) > 1"""

CHECK_ACCEPTED_TYPES_SQL = STAR_CTES + """
SELECT type AS value, count(*) AS n FROM fact WHERE type IS NOT NULL AND type NOT IN ('Movie', 'TV Show') GROUP BY type"""

CHECK_EQUAL_ROW_COUNT_SQL = STAR_CTES + """
SELECT (SELECT count(*) FROM fact) AS n_a, (SELECT count(*) FROM titles) AS n_b,
       (SELECT count(*) FROM fact) = (SELECT count(*) FROM titles) AS passed"""

CHECK_NOT_NULL_SQL = STAR_CTES + """
SELECT 'fact' AS table_name, 'show_id' AS column_name, count(*) FILTER (WHERE show_id IS NULL) AS failures FROM fact
UNION ALL SELECT 'titles', 'title', count(*) FILTER (WHERE title IS NULL) FROM titles
UNION ALL SELECT 'titles', 'director', count(*) FILTER (WHERE director IS NULL) FROM titles
UNION ALL SELECT 'genres', 'genre', count(*) FILTER (WHERE genre IS NULL) FROM genres
UNION ALL SELECT 'countries', 'country', count(*) FILTER (WHERE country IS NULL) FROM countries
UNION ALL SELECT 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'credits', 'cast_name', count(*) FILTER (WHERE cast_name IS NULL) FROM credits"""
CHECK_NOT_NULL_SQL = CHECK_NOT_NULL_SQL.replace("SELECT 'fact'", "SELECT *, failures = 0 AS passed FROM (SELECT 'fact'", 1) + ")"

CHECK_NOT_EMPTY_SQL = "SELECT count(*) AS row_count, count(*) > 0 AS passed FROM raw_titles"

_STG_SAFE = f"""
, stg AS (SELECT show_id, type, title, {_fill('director', 'Unknown')} AS director, {_fill('"cast"', 'Unknown')} AS "cast",
    {_fill('country', 'International')} AS country,
    CASE WHEN {_blank('date_added')} THEN make_date(CAST(release_year AS INT), 1, 1) ELSE {_parse_date('date_added')} END AS date_added,
    release_year, {_fill('rating', 'Unknown')} AS rating, {_fill('duration', 'Unknown')} AS duration, listed_in, description
  FROM raw_titles)
"""

NULL_PROFILE_SQL = STAR_CTES + _STG_SAFE + """
SELECT count(*) FILTER (WHERE director IS NULL) AS null_director, count(*) FILTER (WHERE "cast" IS NULL) AS null_cast,
       count(*) FILTER (WHERE country IS NULL) AS null_country, count(*) FILTER (WHERE date_added IS NULL) AS null_date_added,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating, count(*) FILTER (WHERE duration IS NULL) AS null_duration,
       count(*) FILTER (WHERE release_year IS NULL) AS null_release_year,
       count(*) FILTER (WHERE director IS NULL) + count(*) FILTER (WHERE "cast" IS NULL)
       + count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE date_added IS NULL)
       + count(*) FILTER (WHERE rating IS NULL) + count(*) FILTER (WHERE duration IS NULL)
       + count(*) FILTER (WHERE release_year IS NULL) AS total_nulls
FROM stg"""

FILL_PROFILE_SQL = STAR_CTES + _STG_SAFE + """
SELECT count(*) FILTER (WHERE director = 'Unknown') AS filled_director, count(*) FILTER (WHERE "cast" = 'Unknown') AS filled_cast,
       count(*) FILTER (WHERE country = 'International') AS filled_country,
       count(*) FILTER (WHERE rating = 'Unknown') AS filled_rating, count(*) FILTER (WHERE duration = 'Unknown') AS filled_duration
FROM stg"""

FALLBACK_DATE_ROWS_SQL = STAR_CTES + _STG_SAFE + """
SELECT show_id, title, date_added, release_year FROM stg
WHERE month(date_added) = 1 AND day(date_added) = 1
ORDER BY show_id NULLS FIRST, title NULLS FIRST, date_added NULLS FIRST, release_year NULLS FIRST LIMIT 10"""

DEDUPE_RAW_TITLES_SQL = """
WITH d AS (SELECT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration,
                  listed_in, description, count(*) AS copies
           FROM raw_titles WHERE show_id IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY show_id) > 1 AS conflict FROM d"""


# Change feed.

MERGE_UPDATES_INTO_RAW_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
                          FROM title_updates) WHERE rn = 1),
base AS (SELECT DISTINCT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration,
                listed_in, description FROM raw_titles WHERE show_id IS NOT NULL)
SELECT b.*, CAST(NULL AS BIGINT) AS last_change_id FROM base b WHERE show_id NOT IN (SELECT show_id FROM w)
UNION ALL
SELECT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description,
       change_id FROM w WHERE op = 'upsert'"""

SNAPSHOT_FROM_UPDATES_SQL = """
SELECT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description,
       change_id AS last_change_id, CAST(changed_at AS TIMESTAMP) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM title_updates)
WHERE rn = 1 AND op = 'upsert'"""

TITLE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM title_updates)
SELECT change_id, show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in,
       description, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS valid_to FROM c)
WHERE op = 'upsert'"""

UPDATE_LATENESS_SQL = """
WITH c AS (SELECT DISTINCT change_id, changed_at, received_at FROM title_updates)
SELECT CAST(received_at AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > CAST(3600000000 AS BIGINT)) AS late_changes,
       max((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS max_lateness_seconds
FROM c GROUP BY ALL"""

HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, op, count(DISTINCT change_id) AS changes,
       count(DISTINCT show_id) AS titles
FROM title_updates GROUP BY ALL"""

BUILD_STAR_SCHEMA_SQL = STAR_CTES + """
, t AS (
  SELECT 'unique' AS test_name, 'fact' AS table_name, 'show_id' AS column_name,
         (SELECT count(*) FROM (SELECT show_id FROM fact WHERE show_id IS NOT NULL GROUP BY show_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'fact', 'show_id', count(*) FILTER (WHERE show_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'titles', 'title', count(*) FILTER (WHERE title IS NULL) FROM titles
  UNION ALL SELECT 'not_null', 'titles', 'director', count(*) FILTER (WHERE director IS NULL) FROM titles
  UNION ALL SELECT 'not_null', 'genres', 'genre', count(*) FILTER (WHERE genre IS NULL) FROM genres
  UNION ALL SELECT 'not_null', 'countries', 'country', count(*) FILTER (WHERE country IS NULL) FROM countries
  UNION ALL SELECT 'not_null', 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
  UNION ALL SELECT 'not_null', 'credits', 'cast_name', count(*) FILTER (WHERE cast_name IS NULL) FROM credits
  UNION ALL SELECT 'equal_row_count', 'fact', NULL,
         CASE WHEN (SELECT count(*) FROM fact) = (SELECT count(*) FROM titles) THEN 0 ELSE 1 END)
SELECT test_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t"""

QUARANTINE_RAW_ROWS_SQL = STAR_CTES + f"""
, k AS (SELECT show_id, count(*) AS n FROM raw_titles WHERE show_id IS NOT NULL GROUP BY show_id),
flagged AS (
  SELECT r.*, list_filter([
      CASE WHEN NOT {_blank('r.date_added')} AND {_parse_date('r.date_added')} IS NULL THEN 'bad_date' END,
      CASE WHEN r.type IS NULL OR r.type NOT IN ('Movie', 'TV Show') THEN 'bad_type' END,
      CASE WHEN k.n > 1 THEN 'duplicate_show_id' END,
      CASE WHEN r.show_id IS NULL THEN 'null_show_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_titles r LEFT JOIN k ON r.show_id = k.show_id)
SELECT * FROM flagged WHERE len(reasons) > 0"""

# The star models over the raw table with every change applied.
_UPDATED_STAR_CTES = (
    "WITH raw_titles AS (SELECT * EXCLUDE (last_change_id) FROM ("
    + MERGE_UPDATES_INTO_RAW_SQL.strip()
    + "))"
    + STAR_CTES.replace("\nWITH\n", ",\n", 1)
)

REFRESH_STAR_FROM_UPDATES_SQL = (
    _UPDATED_STAR_CTES
    + """
SELECT 'fact' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'titles', count(*) FROM titles
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'credits', count(*) FROM credits"""
)

MONTHLY_CATALOG_BALANCE_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(CAST(changed_at AS TIMESTAMP))), max(CAST(changed_at AS TIMESTAMP)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM title_updates),
ids AS (SELECT show_id, bool_or(known) AS known FROM (
  SELECT show_id, true AS known FROM raw_titles WHERE show_id IS NOT NULL UNION ALL SELECT show_id, false FROM title_updates) GROUP BY show_id),
states AS (
  SELECT m.month, i.show_id,
    coalesce(arg_max(u.op, (u.changed_at, u.change_id)) FILTER (WHERE CAST(u.changed_at AS TIMESTAMP) < m.month) = 'upsert', any_value(i.known)) AS before,
    coalesce(arg_max(u.op, (u.changed_at, u.change_id)) FILTER (WHERE CAST(u.changed_at AS TIMESTAMP) < m.month + INTERVAL 1 MONTH) = 'upsert', any_value(i.known)) AS after,
    coalesce(bool_or(date_trunc('month', CAST(u.changed_at AS TIMESTAMP)) = m.month), false) AS touched
  FROM months m CROSS JOIN ids i LEFT JOIN title_updates u ON u.show_id = i.show_id
  GROUP BY m.month, i.show_id)
SELECT month, count(*) FILTER (WHERE before) AS opening, count(*) FILTER (WHERE after AND NOT before) AS added,
       count(*) FILTER (WHERE before AND NOT after) AS withdrawn, count(*) FILTER (WHERE before AND after AND touched) AS edited,
       count(*) FILTER (WHERE after) AS closing
FROM states GROUP BY month"""

SECOND_SEASON_LINKS_SQL = STAR_CTES + _TV + f"""
, shows AS (SELECT show_id, bool_or(seasons >= 2) AS renewed FROM tvg WHERE show_id IS NOT NULL GROUP BY show_id),
named AS (
  SELECT show_id, 'genre' AS kind, genre AS value FROM genres
  UNION SELECT show_id, 'rating', rating FROM ratings
  UNION SELECT show_id, 'director', name FROM (SELECT show_id, unnest({_split_trim('director')}) AS name FROM titles) WHERE name <> ''
  UNION SELECT show_id, 'all', 'all' FROM shows)
SELECT kind, value, count(*) AS shows, count(*) FILTER (WHERE renewed) AS renewed, 100.0 * count(*) FILTER (WHERE renewed) / count(*) AS pct_renewed
FROM named JOIN shows USING (show_id) GROUP BY kind, value"""


def _people(names: str) -> str:
    return f"list_filter({_split_trim(names)}, lambda t: t <> '' AND t <> 'Unknown')"



RELATED_TITLES_SQL = f"""
WITH held AS (
  SELECT show_id, "cast" AS names FROM raw_titles UNION ALL SELECT show_id, director FROM raw_titles),
p AS (SELECT DISTINCT show_id, unnest({_people('names')}) AS name FROM held WHERE show_id IS NOT NULL),
size AS (SELECT show_id, count(*) AS n FROM p GROUP BY ALL),
pairs AS (
  SELECT a.show_id, b.show_id AS related_id, count(*) AS shared
  FROM p a JOIN p b ON a.name = b.name AND a.show_id <> b.show_id GROUP BY ALL),
s AS (
  SELECT pairs.*, shared / (x.n + y.n - shared) AS similarity
  FROM pairs JOIN size x ON x.show_id = pairs.show_id JOIN size y ON y.show_id = related_id)
SELECT show_id, row_number() OVER (PARTITION BY show_id ORDER BY similarity DESC, related_id) AS rank, related_id, shared, similarity
FROM s QUALIFY rank <= 10"""

_EDITED = ["type", "title", "director", '"cast"', "country", "date_added", "release_year", "rating", "duration", "listed_in", "description"]

TITLE_FIELD_CHANGES_SQL = f"""
WITH loaded AS (
  SELECT * FROM (SELECT DISTINCT * FROM raw_titles) WHERE show_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY show_id) = 1),
c AS (
  SELECT DISTINCT change_id, show_id, changed_at, op, {', '.join(_EDITED)} FROM title_updates
  UNION ALL SELECT -1, show_id, TIMESTAMP '0001-01-01', 'upsert', {', '.join(_EDITED)} FROM loaded),
v AS (
  SELECT change_id, show_id, changed_at, op, lag(op) OVER w AS was,
         unnest([{', '.join(f"{{'name': '{c.strip(chr(34))}', 'now': CAST({c} AS VARCHAR), 'old': CAST(lag({c}) OVER w AS VARCHAR)}}" for c in _EDITED)}]) AS e
  FROM c WINDOW w AS (PARTITION BY show_id ORDER BY changed_at, change_id))
SELECT change_id, show_id, changed_at, e.name AS column_name, e.old AS old_value, e.now AS new_value
FROM v WHERE op = 'upsert' AND was = 'upsert' AND e.old IS DISTINCT FROM e.now"""

DIRECTOR_INFLUENCE_SQL = STAR_CTES + f"""
, listed AS (SELECT show_id, min(date_added) AS day FROM fact WHERE show_id IS NOT NULL GROUP BY ALL HAVING day IS NOT NULL),
d AS (SELECT DISTINCT show_id, unnest({_people('director')}) AS name FROM raw_titles),
t AS (
  SELECT show_id, bool_or(EXISTS (
    SELECT 1 FROM d o JOIN listed ol USING (show_id) WHERE o.name = d.name AND o.show_id <> d.show_id AND ol.day < listed.day)) AS returning_title
  FROM d JOIN listed USING (show_id) GROUP BY ALL),
v AS (
  SELECT DISTINCT show_id, 'genre' AS kind, genre AS value FROM genres
  UNION ALL SELECT DISTINCT show_id, 'country', country FROM countries
  UNION ALL SELECT show_id, 'all', 'all' FROM t)
SELECT kind, value, count(*) AS titles, count(*) FILTER (WHERE returning_title) AS returning_titles,
       100.0 * count(*) FILTER (WHERE returning_title) / count(*) AS pct_returning
FROM v JOIN t USING (show_id) GROUP BY ALL"""

GENRE_THEME_WORDS_SQL = STAR_CTES + r"""
, w AS (SELECT DISTINCT show_id, unnest(regexp_extract_all(nfc_normalize(lower(description)), '[\p{L}\p{M}]+')) AS word
        FROM raw_titles WHERE show_id IS NOT NULL),
everywhere AS (SELECT word, count(*) AS c, (SELECT count(DISTINCT show_id) FROM w) AS total FROM w GROUP BY word),
g AS (SELECT DISTINCT show_id, genre FROM genres WHERE genre <> '' AND show_id IN (SELECT show_id FROM w)),
size AS (SELECT genre, count(*) AS n FROM g GROUP BY genre),
b AS (SELECT genre, word, count(*) AS uses FROM g JOIN w USING (show_id) GROUP BY ALL)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY uses * total - c * n DESC, word) AS rank, word,
       100.0 * uses / n AS genre_pct, 100.0 * c / total AS catalogue_pct
FROM b JOIN size USING (genre) JOIN everywhere USING (word) WHERE uses * total > c * n QUALIFY rank <= 20"""

LIVE_FACET_COUNTS_SQL = _UPDATED_STAR_CTES + """
SELECT facet, value, count(DISTINCT show_id) AS titles FROM (
  SELECT show_id, 'type' AS facet, type AS value FROM fact
  UNION ALL SELECT show_id, 'release_year', CAST(release_year AS VARCHAR) FROM fact
  UNION ALL SELECT show_id, 'year_added', CAST(year(date_added) AS VARCHAR) FROM fact
  UNION ALL SELECT show_id, 'rating', rating FROM ratings
  UNION ALL SELECT show_id, 'country', country FROM countries
  UNION ALL SELECT show_id, 'genre', genre FROM genres)
WHERE value IS NOT NULL GROUP BY ALL"""
