"""SQL pieces stating the jobs' results for tests (DuckDB dialect).

Silver stated declaratively: usable rows, then the greatest per aircraft and
second. ``{mean}`` expands to an exact two-place mean of ``speed_ms`` for
speeds of at most two decimals, as the feed carries them.
"""

USABLE_ROWS_PREDICATE = (
    "latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) "
    "AND altitude_m IS NOT NULL AND NOT isnan(altitude_m) AND speed_ms IS NOT NULL AND NOT isnan(speed_ms)"
)

AIRBORNE_PREDICATE = "altitude_m > 0 AND speed_ms > 0"

SILVER_FROM_BRONZE = f"""
silver AS (
  SELECT aircraft_id, callsign, country, longitude, latitude, altitude_m, speed_ms, observed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY aircraft_id, observed_at
      ORDER BY altitude_m DESC NULLS LAST, speed_ms DESC NULLS LAST, latitude DESC NULLS LAST,
               longitude DESC NULLS LAST, callsign DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM bronze_positions
    WHERE {USABLE_ROWS_PREDICATE} AND {AIRBORNE_PREDICATE}
  ) ranked
  WHERE rn = 1
)"""

TWO_PLACE_MEAN_SPEED = (
    "CASE WHEN max(speed_ms) = 'Infinity'::DOUBLE THEN 'Infinity'::DOUBLE "
    "ELSE CAST((2 * sum(CASE WHEN isfinite(speed_ms) THEN CAST(round(speed_ms * 100) AS BIGINT) END) + count(*))"
    " // (2 * count(*)) AS DOUBLE) / 100 END"
)

GOLD_FROM_SILVER = f"""
gold AS (
  SELECT aircraft_id, callsign, country,
         max(altitude_m) AS max_altitude_m,
         {TWO_PLACE_MEAN_SPEED} AS avg_speed_ms,
         count(*) AS sightings,
         max(observed_at) AS last_seen_at,
         arg_max(latitude, observed_at) AS last_latitude,
         arg_max(longitude, observed_at) AS last_longitude
  FROM silver
  GROUP BY aircraft_id, callsign, country
)"""

# Unicode white space as a regular-expression class: the separators plus tab,
# newline, vertical tab, form feed, return and U+0085.
UNICODE_BLANK_CLASS = r"[\pZ\t\n\x0B\f\r\x{85}]"
# A slot's text as a number: decimal text, NaN and the infinities; else NULL.
NUMBER_TEXT_CASE = (
    "CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({x} AS DOUBLE) "
    "WHEN regexp_full_match({x}, '[+-]?NaN') THEN 'NaN'::DOUBLE "
    "WHEN {x} IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE "
    "WHEN {x} = '-Infinity' THEN '-Infinity'::DOUBLE END"
)

# Topic record payloads as typed fields. Bare NaN and Infinity (outside
# strict JSON) are quoted first; then a number field takes numbers and the
# quoted special values, a time field only whole numbers within a long, a text
# field strings (or the text of any other value), and anything that is not a
# JSON object gives NULLs.
_PAYLOAD = (
    "regexp_replace(decode(value), ':(\\s*)(-?Infinity|NaN)(\\s*[,}])', ':\\1\"\\2\"\\3', 'g')"
)


def _number_field(name: str) -> str:
    x = f"json_extract(j, '$.{name}')"
    text = f"json_extract_string(j, '$.{name}')"
    return (
        f"CASE WHEN json_type({x}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST({x} AS DOUBLE) "
        f"WHEN json_type({x}) = 'VARCHAR' AND {text} IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST({text} AS DOUBLE) END"
    )


def _text_field(name: str) -> str:
    x = f"json_extract(j, '$.{name}')"
    return (
        f"CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string(j, '$.{name}') "
        f"WHEN json_type({x}) = 'NULL' THEN NULL WHEN {x} IS NOT NULL THEN CAST({x} AS VARCHAR) END"
    )


def _time_field(name: str) -> str:
    x = f"json_extract(j, '$.{name}')"
    return (
        f"CASE WHEN json_type({x}) = 'BIGINT' OR (json_type({x}) = 'UBIGINT' "
        f"AND CAST({x} AS UBIGINT) <= 9223372036854775807) THEN CAST({x} AS BIGINT) END"
    )


_PARSED_RECORDS = (
    f"(SELECT CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN p::JSON END AS j, record_time, "
    f'topic, "partition", "offset", value '
    f'FROM (SELECT {_PAYLOAD} AS p, timestamp AS record_time, topic, "partition", "offset", value '
    f"FROM position_messages) payloads) parsed"
)

MESSAGE_FIELDS_SQL = f"""
SELECT {_text_field('id_vuelo')} AS id_vuelo, {_text_field('callsign')} AS callsign, {_text_field('pais')} AS pais,
       {_number_field('longitud')} AS longitud, {_number_field('latitud')} AS latitud,
       {_number_field('altitud')} AS altitud, {_number_field('velocidad')} AS velocidad,
       {_time_field('timestamp')} AS timestamp
FROM {_PARSED_RECORDS}
"""

MESSAGE_OBSERVATIONS_SQL = """
SELECT id_vuelo AS aircraft_id, callsign, pais AS country, longitud AS longitude, latitud AS latitude,
       altitud AS altitude_m, velocidad AS speed_ms, timestamp AS observed_at
FROM ({fields}) fields
""".format(fields=MESSAGE_FIELDS_SQL)

RECORD_LATENESS_SQL = f"""
SELECT received - received % 3600 AS bucket_start,
       count(*) AS records,
       count(observed) AS timed_records,
       count(*) FILTER (WHERE received - observed > 300) AS late_records,
       max(received - observed) AS max_lag_s
FROM (SELECT CAST(floor(epoch(record_time)) AS BIGINT) AS received, {_time_field('timestamp')} AS observed
      FROM {_PARSED_RECORDS}) timed
GROUP BY 1
"""


def _lost_field(name: str) -> str:
    typed = _time_field(name) if name == "timestamp" else _number_field(name)
    return f"CASE WHEN json_type(json_extract(j, '$.{name}')) <> 'NULL' AND ({typed}) IS NULL THEN '{name}' END"


_LOST_FIELDS = ", ".join(_lost_field(name) for name in ("longitud", "latitud", "altitud", "velocidad", "timestamp"))

# Records that are no JSON object, or hold something else in a number field.
SPOILT_RECORDS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", value, lost_fields
FROM (SELECT *, CASE WHEN j IS NOT NULL THEN list_filter([{_LOST_FIELDS}], lambda x: x IS NOT NULL) END AS lost_fields
      FROM {_PARSED_RECORDS}) marked
WHERE lost_fields IS NULL OR len(lost_fields) > 0
"""
