"""Reference SQL (DuckDB dialect) for the panel analytics, geocode reports and parcel checks.

Each constant states, over the raw input tables, what the Spark query of the
same name returns; the tests run both and compare the rows.
"""

from landledger.operators.panel_sql import PANEL_SQL, UNIQUE_ADDRESSES_SQL

_PERIODS = "(SELECT DISTINCT start_date, end_date FROM manifests WHERE dataset = 'vacancy')"
_KEY_PERIODS = f"""(SELECT start_date, address_key,
        max(CASE WHEN address_vacancy_indicator = 'Y' THEN 1 ELSE 0 END) AS v,
        min(route_num) AS route, min(walk_sequence) AS walk
   FROM ({PANEL_SQL}) WHERE address_key IS NOT NULL GROUP BY start_date, address_key)"""
_PAIRS = f"""(SELECT start_date, lag(start_date) OVER (ORDER BY start_date) AS previous_start_date
   FROM {_PERIODS})"""

VACANCY_RATE_BY_QUARTER_SQL = f"""
SELECT k.start_date, p.end_date, count(*) AS addresses, sum(v) AS vacant, sum(v) / count(*) AS vacancy_rate
FROM {_KEY_PERIODS} k JOIN {_PERIODS} p USING (start_date)
GROUP BY k.start_date, p.end_date
"""

VACANCY_RATE_BY_ZIP_QUARTER_SQL = f"""
WITH z AS (
  SELECT zip_code, start_date, address_key, max(CASE WHEN address_vacancy_indicator = 'Y' THEN 1 ELSE 0 END) AS v
  FROM ({PANEL_SQL}) WHERE address_key IS NOT NULL GROUP BY zip_code, start_date, address_key
)
SELECT zip_code, start_date, count(*) AS addresses, sum(v) AS vacant, sum(v) / count(*) AS vacancy_rate
FROM z GROUP BY zip_code, start_date
"""

VACANCY_TRANSITIONS_BY_QUARTER_SQL = f"""
WITH kp AS {_KEY_PERIODS}, pairs AS (SELECT * FROM {_PAIRS} WHERE previous_start_date IS NOT NULL)
SELECT pairs.start_date, pairs.previous_start_date,
       count(*) FILTER (WHERE c.v = 1 AND p.v = 0) AS became_vacant,
       count(*) FILTER (WHERE c.v = 0 AND p.v = 1) AS became_occupied,
       count(*) FILTER (WHERE c.v = 1 AND p.v = 1) AS stayed_vacant,
       count(*) FILTER (WHERE c.v = 0 AND p.v = 0) AS stayed_occupied
FROM pairs
LEFT JOIN kp c ON c.start_date = pairs.start_date
LEFT JOIN kp p ON p.start_date = pairs.previous_start_date AND p.address_key = c.address_key
GROUP BY pairs.start_date, pairs.previous_start_date
"""

ROUTE_REASSIGNMENTS_BY_QUARTER_SQL = f"""
WITH kp AS {_KEY_PERIODS}, pairs AS (SELECT * FROM {_PAIRS} WHERE previous_start_date IS NOT NULL),
both_ AS (
  SELECT pairs.start_date, c.route AS r1, p.route AS r0, c.walk AS w1, p.walk AS w0
  FROM pairs JOIN kp c ON c.start_date = pairs.start_date
  JOIN kp p ON p.start_date = pairs.previous_start_date AND p.address_key = c.address_key
)
SELECT pairs.start_date, count(b.start_date) AS compared,
       count(*) FILTER (WHERE b.r1 IS DISTINCT FROM b.r0 AND b.start_date IS NOT NULL) AS route_changed,
       count(*) FILTER (WHERE b.w1 IS DISTINCT FROM b.w0 AND b.start_date IS NOT NULL) AS walk_changed
FROM pairs LEFT JOIN both_ b ON b.start_date = pairs.start_date
GROUP BY pairs.start_date
"""

NOSTAT_REASON_COUNTS_SQL = f"""
SELECT start_date, count(*) AS rows,
       count(*) FILTER (WHERE no_stat__new_growth = 'Y') AS new_growth,
       count(*) FILTER (WHERE no_stat__vacant = 'Y') AS vacant,
       count(*) FILTER (WHERE no_stat__throwback = 'Y') AS throwback,
       count(*) FILTER (WHERE no_stat__drop_apartments = 'Y') AS drop_apartments,
       count(*) FILTER (WHERE general_nostat_indicator = 'Y') AS general_nostat
FROM ({PANEL_SQL}) GROUP BY start_date
"""

ADDRESS_ENTRIES_EXITS_BY_QUARTER_SQL = f"""
WITH kp AS {_KEY_PERIODS},
span AS (SELECT address_key, min(start_date) AS f, max(start_date) AS l FROM kp GROUP BY address_key)
SELECT p.start_date,
       (SELECT count(*) FROM kp WHERE kp.start_date = p.start_date) AS present,
       (SELECT count(*) FROM span WHERE f = p.start_date) AS entered,
       (SELECT count(*) FROM span WHERE l = p.start_date) AS last_seen_here
FROM (SELECT DISTINCT start_date FROM {_PERIODS}) p
"""

CURRENT_VACANCY_STATUS_SQL = f"""
WITH kp AS {_KEY_PERIODS}, last AS (SELECT address_key, max(start_date) AS last_seen FROM kp GROUP BY address_key)
SELECT last.address_key, last.last_seen, kp.v = 1 AS vacant,
       last.last_seen = (SELECT max(start_date) FROM {_PERIODS}) AS in_latest
FROM last JOIN kp ON kp.address_key = last.address_key AND kp.start_date = last.last_seen
"""

SNAPSHOT_GAPS_SQL = f"""
WITH kp AS {_KEY_PERIODS},
span AS (SELECT address_key, min(start_date) AS f, max(start_date) AS l FROM kp GROUP BY address_key)
SELECT s.address_key, p.start_date AS missing_start_date, p.end_date AS missing_end_date
FROM span s JOIN {_PERIODS} p ON p.start_date > s.f AND p.start_date < s.l
WHERE NOT EXISTS (SELECT 1 FROM kp WHERE kp.address_key = s.address_key AND kp.start_date = p.start_date)
"""

# The next statements read the spells as a view of that name.
ADDRESS_STATE_AS_OF_SQL = """
SELECT address_key, start_date, end_date, address_vacancy_indicator, general_nostat_indicator, record_type_code
FROM spells
WHERE address_key IS NOT NULL AND start_date <= DATE '2023-06-30' AND end_date >= DATE '2023-06-30'
"""

_SPELL_QUARTERS = f"""(SELECT s.*, (SELECT count(*) FROM {_PERIODS} p WHERE p.start_date BETWEEN s.start_date AND s.end_date) AS quarters
   FROM spells s)"""

VACANCY_SURVIVAL_BY_ZIP_SQL = f"""
WITH numbers AS (SELECT start_date, row_number() OVER (ORDER BY start_date) AS n FROM {_PERIODS}),
seen AS (
  SELECT address_key, n, max(coalesce(address_vacancy_indicator = 'Y', false)) AS vacant,
         min(CASE WHEN address_vacancy_indicator = 'Y' THEN zip_code END) AS zip_code
  FROM ({PANEL_SQL}) JOIN numbers USING (start_date) WHERE address_key <> 0 GROUP BY address_key, n
),
placed AS (
  SELECT *, max(n) OVER (PARTITION BY address_key) AS last_seen,
         row_number() OVER (PARTITION BY address_key ORDER BY n) - row_number() OVER (PARTITION BY address_key, vacant ORDER BY n) AS run
  FROM seen
),
vacancies AS (
  SELECT address_key, run, min(n) AS first, max(n) AS last, max(last_seen) AS last_seen, min(zip_code) AS zip_code
  FROM placed WHERE vacant GROUP BY address_key, run
)
SELECT zip_code, q::INTEGER AS quarters, count(*) FILTER (WHERE last_seen >= first + q) AS followed,
       count(*) FILTER (WHERE last >= first + q) AS still_vacant,
       count(*) FILTER (WHERE last >= first + q) / nullif(count(*) FILTER (WHERE last_seen >= first + q), 0) AS survival_share
FROM vacancies, (VALUES (1), (2), (4), (8)) AS steps(q) GROUP BY zip_code, q
"""

VACANT_SPELL_LENGTHS_SQL = f"""
SELECT CAST(quarters AS INTEGER) AS length_quarters, count(*) AS n_spells,
       count(*) FILTER (WHERE end_date = (SELECT max(end_date) FROM {_PERIODS})) AS n_open
FROM {_SPELL_QUARTERS} WHERE address_key IS NOT NULL AND address_vacancy_indicator = 'Y'
GROUP BY quarters
"""

LONG_TERM_VACANT_ADDRESSES_SQL = f"""
WITH s AS (SELECT * FROM {_SPELL_QUARTERS} WHERE address_key IS NOT NULL AND address_key <> 0),
last AS (SELECT * FROM s WHERE start_date = (SELECT max(start_date) FROM s s2 WHERE s2.address_key = s.address_key))
SELECT address_key, start_date AS vacant_since, CAST(quarters AS INTEGER) AS quarters FROM last
WHERE address_vacancy_indicator = 'Y' AND end_date = (SELECT max(end_date) FROM {_PERIODS}) AND quarters >= 8
"""

TOP_VACANT_STREETS_SQL = f"""
WITH latest AS (SELECT * FROM {_KEY_PERIODS} WHERE start_date = (SELECT max(start_date) FROM {_PERIODS})
                AND address_key <> 0),
named AS (SELECT address_key, upper(trim(street_name)) AS street FROM ({UNIQUE_ADDRESSES_SQL})
          WHERE address_key IS NOT NULL AND street_name IS NOT NULL AND upper(trim(street_name)) <> 'PO BOX'),
per AS (SELECT street, sum(v) AS vacant_addresses, count(*) AS addresses FROM latest JOIN named USING (address_key)
        GROUP BY street)
SELECT CAST(row_number() OVER (ORDER BY vacant_addresses DESC, street ASC) AS INTEGER) AS rank, street AS street_name,
       vacant_addresses, addresses
FROM per ORDER BY vacant_addresses DESC, street ASC LIMIT 25
"""

DUPLICATE_QUARTER_KEYS_SQL = f"""
WITH p AS (SELECT * FROM ({PANEL_SQL}) WHERE address_key IS NOT NULL)
SELECT address_key, start_date, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM p p2 WHERE p2.address_key = p.address_key
                              AND p2.start_date = p.start_date)) AS n_distinct_rows,
       count(DISTINCT address_vacancy_indicator) + max(CASE WHEN address_vacancy_indicator IS NULL THEN 1 ELSE 0 END)
         AS vacancy_values
FROM p GROUP BY address_key, start_date HAVING count(*) >= 2
"""

GEOCODE_METHOD_SUMMARY_SQL = """
SELECT geocode_method, count(*) AS rows, count(DISTINCT address_key) AS distinct_keys,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates,
       count(geom) AS with_geom, avg(confidence) AS avg_confidence
FROM geocodes GROUP BY geocode_method
"""

GEOCODE_INCONSISTENCIES_SQL = """
SELECT * FROM (
  SELECT address_key, latitude, longitude, geocode_method,
         CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'partial_coordinates'
              WHEN geom IS NOT NULL AND (geom.x IS DISTINCT FROM longitude OR geom.y IS DISTINCT FROM latitude
                                         OR geom.srid IS DISTINCT FROM 4326) THEN 'geom_mismatch'
              WHEN geocode_method = 'unresolved' AND (latitude IS NOT NULL OR longitude IS NOT NULL)
                THEN 'unresolved_with_coordinates'
              WHEN geocode_method IN ('cache', 'address_point') AND latitude IS NULL AND longitude IS NULL
                THEN 'resolved_without_coordinates'
              WHEN geocode_method IS NULL THEN 'null_method' END AS reason
  FROM geocodes) WHERE reason IS NOT NULL
"""

GEOMETRY_BACKFILL_SQL = """
SELECT address_key, latitude, longitude, geocode_method, confidence,
       CASE WHEN geom IS NOT NULL THEN geom
            WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {'x': longitude, 'y': latitude, 'srid': CAST(4326 AS INTEGER)} END AS geom
FROM geocodes
"""

ZIP_CENTROIDS_SQL = """
SELECT zip_code, count(*) AS n_points, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM address_points GROUP BY zip_code
"""

PARCEL_DUPLICATE_IDS_SQL = """
SELECT parcel_id, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM parcels p2
                                        WHERE p2.parcel_id = p.parcel_id)) AS n_distinct_rows
FROM parcels p GROUP BY parcel_id HAVING count(*) >= 2
"""

_SOURCE = f"(SELECT * FROM ({UNIQUE_ADDRESSES_SQL}) WHERE trim(street_name) <> 'PO BOX')"

REMAINING_COUNT_SQL = f"""
SELECT count(*) AS remaining FROM {_SOURCE} s
WHERE s.address_key IS NULL OR NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.address_key = s.address_key)
"""

REMAINING_ESTIMATE_SQL = f"""
SELECT greatest((SELECT count(*) FROM ({UNIQUE_ADDRESSES_SQL})) - (SELECT count(*) FROM geocodes), 0)
  AS remaining_estimate
"""

GEOCODE_COVERAGE_BY_ZIP_SQL = f"""
WITH a AS (SELECT * FROM {_SOURCE} WHERE address_key IS NOT NULL),
located AS (SELECT DISTINCT address_key FROM geocodes WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT zip_code, count(*) AS addresses, count(l.address_key) AS located, count(l.address_key) / count(*) AS coverage
FROM a LEFT JOIN located l USING (address_key) GROUP BY zip_code
"""


def _norm(x: str) -> str:
    return f"trim(regexp_replace(upper(coalesce({x}, '')), '\\s+', ' ', 'g'))"


_LOOKUP = f"""(SELECT address_key, {_norm('street_num')} AS hn,
        {_norm("concat_ws(' ', street_pre_directional, street_name, street_post_directional)")} AS sn,
        {_norm('street_suffix')} AS st, {_norm('city_name')} AS ci, {_norm('state_code')} AS sa, {_norm('zip_code')} AS zi
   FROM {_SOURCE} WHERE address_key IS NOT NULL)"""
_KEY6 = (f"{_norm('house_number')} AS hn, {_norm('street_name')} AS sn, {_norm('street_type')} AS st, "
         f"{_norm('city')} AS ci, {_norm('state')} AS sa, {_norm('zip_code')} AS zi")
_CACHE_BEST = f"""(SELECT * FROM (SELECT {_KEY6}, latitude, longitude, confidence,
        row_number() OVER (PARTITION BY {_norm('house_number')}, {_norm('street_name')}, {_norm('street_type')},
                           {_norm('city')}, {_norm('state')}, {_norm('zip_code')}
                           ORDER BY cached_at DESC, confidence DESC, cache_id ASC) AS rn
   FROM geocode_cache) WHERE rn = 1)"""
_POINT_BEST = f"""(SELECT * FROM (SELECT {_KEY6}, latitude, longitude, confidence,
        row_number() OVER (PARTITION BY {_norm('house_number')}, {_norm('street_name')}, {_norm('street_type')},
                           {_norm('city')}, {_norm('state')}, {_norm('zip_code')}
                           ORDER BY confidence DESC, point_id ASC) AS rn
   FROM address_points) WHERE rn = 1)"""

GEOCODE_CACHE_LOOKUP_SQL = f"""
SELECT a.address_key, c.latitude, c.longitude, CASE WHEN c.hn IS NOT NULL THEN 'cache' ELSE 'unresolved' END
       AS geocode_method, c.confidence
FROM {_LOOKUP} a LEFT JOIN {_CACHE_BEST} c USING (hn, sn, st, ci, sa, zi)
"""

GEOCODE_PENDING_SQL = f"""
WITH r AS (
  SELECT a.address_key,
         CASE WHEN c.hn IS NOT NULL THEN c.latitude ELSE p.latitude END AS latitude,
         CASE WHEN c.hn IS NOT NULL THEN c.longitude ELSE p.longitude END AS longitude,
         CASE WHEN c.hn IS NOT NULL THEN 'cache' WHEN p.hn IS NOT NULL THEN 'address_point' ELSE 'unresolved' END
           AS geocode_method,
         CASE WHEN c.hn IS NOT NULL THEN c.confidence ELSE p.confidence END AS confidence
  FROM {_LOOKUP} a LEFT JOIN {_CACHE_BEST} c USING (hn, sn, st, ci, sa, zi)
  LEFT JOIN {_POINT_BEST} p USING (hn, sn, st, ci, sa, zi)
  WHERE NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.address_key = a.address_key)
)
SELECT *, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
               THEN {{'x': longitude, 'y': latitude, 'srid': CAST(4326 AS INTEGER)}} END AS geom
FROM r
"""

UNRESOLVABLE_ADDRESSES_SQL = f"""
SELECT address_key, hn AS house_number, sn AS street_name, st AS street_type, ci AS city, sa AS state, zi AS zip_code
FROM {_LOOKUP} a
WHERE NOT EXISTS (SELECT 1 FROM (SELECT {_KEY6} FROM geocode_cache) c
                  WHERE (c.hn, c.sn, c.st, c.ci, c.sa, c.zi) = (a.hn, a.sn, a.st, a.ci, a.sa, a.zi))
  AND NOT EXISTS (SELECT 1 FROM (SELECT {_KEY6} FROM address_points) p
                  WHERE (p.hn, p.sn, p.st, p.ci, p.sa, p.zi) = (a.hn, a.sn, a.st, a.ci, a.sa, a.zi))
"""
