"""Reference SQL (DuckDB dialect) for the vacancy panel and the tables built on it.

Used by the tests as an independent statement of what the Spark operators
compute: it slices lines with a join to the layout and pivots, row by row,
where the Spark plan builds one projection.
"""

from landledger.operators.contracts import SNAPSHOT_TYPES
from landledger.operators.history import ADDRESS_COLUMNS, CARRIED_COLUMNS, KEY, TRACKED_COLUMNS

# Panel columns in output order.
PANEL_COLUMNS = [
    "zip_code", "route_num", "zip4", "walk_sequence", "street_num", "street_pre_directional", "street_name",
    "street_post_directional", "street_suffix", "secondary_unit_designator", "secondary_unit_number",
    "address_vacancy_indicator", "throw_back_indicator", "seasonal_delivery_indicator", "dnd_indicator",
    "college_indicator", "college_start_suppression_date", "college_end_suppression_date", "address_style_flag",
    "simplify_address_count", "drop_indicator", "delivery_point_usage_code", "dpbc_digit", "dpbc_check_digit",
    "update_date", "file_release_date", "override_file_release_date", "county_num", "county_name", "city_name",
    "state_code", "state_num", "congressional_district_number", "owgm_indicator", "record_type_code",
    "address_key", "address_type", "delivery_point_type_code", "no_stat__new_growth", "no_stat__vacant",
    "no_stat__throwback", "no_stat__drop_apartments", "general_nostat_indicator", "filler",
]


def _typed(name: str) -> str:
    v = f"max(CASE WHEN column_name = '{name}' THEN v END)"
    t = SNAPSHOT_TYPES.get(name, "string")
    if t == "bigint":
        return f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN TRY_CAST({v} AS BIGINT) END AS {name}"
    if t == "date":
        return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND substr({v}, 7, 4) <> '0000' "
                f"THEN CAST(try_strptime({v}, '%m/%d/%Y') AS DATE) END AS {name}")
    return f"{v} AS {name}"


# Rows of the panel with their lineage (file_path, line_no).
PANEL_WITH_LINEAGE_SQL = f"""
WITH files AS (
  SELECT path, start_date, end_date, field_reference FROM manifests WHERE dataset = 'vacancy'
), fields AS (
  SELECT layout, column_name, width,
         CAST(sum(width) OVER (PARTITION BY layout ORDER BY ordinal) - width + 1 AS BIGINT) AS pos
  FROM layouts WHERE width IS NOT NULL
), kept AS (
  SELECT l.file_path, l.line_no, regexp_replace(l.line, '\\r$', '') AS line,
         f.start_date, f.end_date, f.field_reference
  FROM snapshot_lines l JOIN files f ON l.file_path = f.path
  WHERE trim(regexp_replace(l.line, '\\r$', ''), ' ') <> ''
), cells AS (
  SELECT k.file_path, k.line_no, k.start_date, k.end_date, d.column_name,
         nullif(trim(substring(k.line, d.pos, d.width), ' \t'), '') AS v
  FROM kept k JOIN fields d ON d.layout = k.field_reference
)
SELECT {", ".join(_typed(c) for c in PANEL_COLUMNS)}, start_date, end_date, file_path, line_no
FROM cells GROUP BY file_path, line_no, start_date, end_date
"""

PANEL_SQL = f"SELECT * EXCLUDE (file_path, line_no) FROM ({PANEL_WITH_LINEAGE_SQL})"

UNIQUE_ADDRESSES_SQL = f"""
SELECT {KEY}, min(start_date) AS start_date, max(end_date) AS end_date,
       {", ".join(f"min({c}) AS {c}" for c in ADDRESS_COLUMNS)}
FROM ({PANEL_SQL}) GROUP BY {KEY}
"""
