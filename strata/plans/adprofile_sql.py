"""Plain-SQL statements (DuckDB dialect) of the ad profile jobs, used to test them.

Each statement reads the raw tables registered as views under their names.
``LOADED`` states which lines load: a line parses to one JSON object and
carries at least one device identifier.
"""

from strata.functions.geo import GEOHASH_ALPHABET
from strata.operators.adlog import IDENTIFIERS, RECORD_FIELDS

_DUCK_TYPES = {"string": "VARCHAR", "double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT"}


def _field(name: str, dtype: str) -> str:
    text = f"(j->>'{name}')"
    if dtype == "string":
        return f"{text} AS {name}"
    return f"TRY_CAST({text} AS {_DUCK_TYPES[dtype]}) AS {name}"


_FIELDS = ",\n         ".join(_field(n, t) for n, t in RECORD_FIELDS)
_ANY_ID = " OR ".join(f"(j->>'{c}') IS NOT NULL" for c in IDENTIFIERS)
_FIRST_ID = "coalesce(" + ", ".join(f"nullif(j->>'{c}', '')" for c in IDENTIFIERS) + ")"

PARSED = """
parsed AS (
  SELECT file_day, line, try(json(line)) AS j FROM ad_log
), good AS (
  SELECT file_day, line, j FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)"""

LOADED = f"""{PARSED},
loaded AS (
  SELECT file_day,
         {_FIELDS},
         {_FIRST_ID} AS first_id
  FROM good WHERE {_ANY_ID}
)"""

AD_LOG_QUALITY_REPORT_SQL = f"""
WITH {PARSED},
flags AS (
  SELECT p.file_day, p.line,
         (g.j IS NULL) AS malformed,
         (g.j IS NOT NULL AND NOT ({_ANY_ID.replace("j->>", "g.j->>")})) AS no_identifier,
         (g.j IS NOT NULL AND NOT coalesce(regexp_full_match(g.j->>'req_time', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                           AND try_strptime(g.j->>'req_time', '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_reqtime,
         (g.j IS NOT NULL AND coalesce(regexp_full_match(g.j->>'req_time', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                       AND CAST(try_strptime(g.j->>'req_time', '%Y-%m-%d %H:%M:%S') AS DATE) < CAST(strptime(p.file_day, '%Y%m%d') AS DATE), false)) AS late
  FROM ad_log p LEFT JOIN (SELECT DISTINCT file_day, line, j FROM good) g ON p.file_day = g.file_day AND p.line = g.line
)
SELECT file_day, count(*) AS lines, count(*) FILTER (WHERE malformed) AS malformed,
       count(*) FILTER (WHERE no_identifier) AS no_identifier,
       count(*) - count(DISTINCT line) AS repeated,
       count(*) FILTER (WHERE bad_reqtime) AS bad_reqtime,
       count(*) FILTER (WHERE late) AS late
FROM flags GROUP BY file_day
"""

REGION_DISTRIBUTION_SQL = f"""
WITH {LOADED}
SELECT file_day, province, city, count(*) AS requests FROM loaded GROUP BY ALL
"""

AD_DIMENSION_REPORTS_SQL = f"""
WITH {LOADED},
fanned AS (
  SELECT file_day, 'region' AS report, province AS dim1, city AS dim2, * EXCLUDE (file_day) FROM loaded
  UNION ALL SELECT file_day, 'app', app_id, NULL, * EXCLUDE (file_day) FROM loaded
  UNION ALL SELECT file_day, 'device', CAST(client AS VARCHAR), NULL, * EXCLUDE (file_day) FROM loaded
  UNION ALL SELECT file_day, 'network', network_name, NULL, * EXCLUDE (file_day) FROM loaded
  UNION ALL SELECT file_day, 'isp', carrier, NULL, * EXCLUDE (file_day) FROM loaded
  UNION ALL SELECT file_day, 'channel', channel_id, NULL, * EXCLUDE (file_day) FROM loaded
)
SELECT file_day, report, dim1, dim2, count(*) AS requests,
       count(*) FILTER (WHERE is_effective = 1) AS effective,
       count(*) FILTER (WHERE is_billing = 1) AS billed,
       count(*) FILTER (WHERE is_bid = 1) AS bids,
       count(*) FILTER (WHERE is_win = 1) AS wins,
       coalesce(sum(win_price) FILTER (WHERE is_win = 1), 0) AS win_price,
       coalesce(sum(payment) FILTER (WHERE is_win = 1), 0) AS payment
FROM fanned GROUP BY file_day, report, dim1, dim2
"""

_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _dict_cte(name: str) -> str:
    left = _TRIM.format(x="split_part(line, '##', 1)")
    right = _TRIM.format(x="substr(line, instr(line, '##') + 2)")
    return (
        f"{name}_dict AS (SELECT {left} AS k, min({right}) AS v FROM code_dicts "
        f"WHERE dict = '{name}' AND instr(line, '##') > 0 GROUP BY 1)"
    )


APP_NAME_DECODE_SQL = f"""
WITH {LOADED}, {_dict_cte('app')}
SELECT session_id, app_id,
       CASE WHEN app_name IS NOT NULL AND {_TRIM.format(x='app_name')} <> '' THEN app_name ELSE d.v END AS decoded_name
FROM loaded LEFT JOIN app_dict d ON loaded.app_id = d.k
"""

DEVICE_CODE_DECODE_SQL = f"""
WITH {LOADED}, {_dict_cte('device')}
SELECT session_id, c.v AS client_code,
       coalesce(n.v, (SELECT v FROM device_dict WHERE k = 'NETWORKOTHER')) AS network_code,
       coalesce(i.v, (SELECT v FROM device_dict WHERE k = 'OPERATOROTHER')) AS isp_code
FROM loaded
LEFT JOIN device_dict c ON CAST(loaded.client AS VARCHAR) = c.k
LEFT JOIN device_dict n ON loaded.network_name = n.k
LEFT JOIN device_dict i ON loaded.carrier = i.k
"""

IP_REGION_ENRICH_SQL = f"""
WITH {LOADED},
addr AS (
  SELECT session_id, ip,
         CASE WHEN regexp_full_match(ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                   AND greatest(CAST(split_part(ip, '.', 1) AS INT), CAST(split_part(ip, '.', 2) AS INT),
                                CAST(split_part(ip, '.', 3) AS INT), CAST(split_part(ip, '.', 4) AS INT)) <= 255
              THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
  FROM loaded
)
SELECT a.session_id, a.ip, a.ip_num, b.province AS ip_province, b.city AS ip_city,
       b.longitude AS ip_longitude, b.latitude AS ip_latitude
FROM addr a LEFT JOIN ip_blocks b ON a.ip_num BETWEEN b.start_ip AND b.end_ip
"""

AD_LOG_DAILY_LOAD_SQL = f"""
WITH {LOADED}
SELECT * EXCLUDE (first_id) FROM loaded WHERE file_day = '20260304'
"""

APP_DAILY_REACH_EXACT_SQL = f"""
WITH {LOADED}
SELECT file_day, app_id, count(DISTINCT first_id) AS users FROM loaded WHERE first_id IS NOT NULL GROUP BY ALL
"""


def _geohash_sql(lat: str, lon: str, length: int = 10) -> str:
    """Standard geohash in SQL: quantise both coordinates, interleave bits (longitude first)."""
    total = 5 * length
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lon_idx = f"least(greatest(CAST(floor(({lon} + 180.0) * {float(1 << lon_bits)} / 360.0) AS BIGINT), 0), {(1 << lon_bits) - 1})"
    lat_idx = f"least(greatest(CAST(floor(({lat} + 90.0) * {float(1 << lat_bits)} / 180.0) AS BIGINT), 0), {(1 << lat_bits) - 1})"
    chars = []
    for c in range(length):
        terms = []
        for b in range(5):
            pos = 5 * c + b
            src, nbits = (lon_idx, lon_bits) if pos % 2 == 0 else (lat_idx, lat_bits)
            terms.append(f"((({src}) >> {nbits - 1 - pos // 2}) & 1) * {1 << (4 - b)}")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' + '.join(terms)} AS INTEGER) + 1, 1)")
    return " || ".join(chars)


_POSITIONED = "longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)"

BUSINESS_AREA_ENRICH_SQL = f"""
WITH {LOADED},
g AS (SELECT session_id, CASE WHEN {_POSITIONED} THEN {_geohash_sql("latitude", "longitude")} END AS geohash FROM loaded),
a AS (SELECT geohash AS gh, min(areas) AS areas FROM trade_areas GROUP BY 1)
SELECT g.session_id, g.geohash, a.areas FROM g LEFT JOIN a ON g.geohash = a.gh
"""


def _user_tags_sql(day_filter: str, by_day: bool = False) -> str:
    dev = _dict_cte("device")

    def tag(prefix: str, value: str) -> str:
        return (
            f"CASE WHEN CAST({value} AS VARCHAR) IS NOT NULL AND CAST({value} AS VARCHAR) <> '' "
            f"THEN '{prefix}@' || CAST({value} AS VARCHAR) END"
        )
    scalars = ", ".join(
        [
            tag("adtype", "slot_type"),
            tag("channel", "channel_id"),
            tag("appname", "decoded_name"),
            tag("sex", "sex"),
            tag("province", "province"),
            tag("city", "city"),
            tag("client", "client_code"),
            tag("network", "network_code"),
            tag("isp", "isp_code"),
            tag("age", "age"),
        ]
    )
    return f"""
WITH {LOADED}, {_dict_cte('app')}, {dev},
day AS (SELECT * FROM loaded WHERE {day_filter}),
e AS (
  SELECT file_day, first_id AS user_id, keywords,
         CASE WHEN app_name IS NOT NULL AND {_TRIM.format(x='app_name')} <> '' THEN app_name ELSE ad.v END AS decoded_name,
         c.v AS client_code,
         coalesce(n.v, (SELECT v FROM device_dict WHERE k = 'NETWORKOTHER')) AS network_code,
         coalesce(i.v, (SELECT v FROM device_dict WHERE k = 'OPERATOROTHER')) AS isp_code,
         slot_type, channel_id, sex, province, city, age,
         CASE WHEN {_POSITIONED} THEN {_geohash_sql("latitude", "longitude")} END AS geohash
  FROM day
  LEFT JOIN app_dict ad ON day.app_id = ad.k
  LEFT JOIN device_dict c ON CAST(day.client AS VARCHAR) = c.k
  LEFT JOIN device_dict n ON day.network_name = n.k
  LEFT JOIN device_dict i ON day.carrier = i.k
  WHERE first_id IS NOT NULL
), areas AS (SELECT geohash AS gh, min(areas) AS areas FROM trade_areas GROUP BY 1),
t AS (
  SELECT file_day, user_id, unnest([{scalars}]) AS tag FROM e
  UNION ALL
  SELECT file_day, user_id, 'keyword@' || unnest(string_split(keywords, '|')) FROM e WHERE keywords IS NOT NULL
  UNION ALL
  SELECT file_day, user_id, 'tradingarea@' || unnest(string_split(a.areas, ',')) FROM e JOIN areas a ON e.geohash = a.gh
  WHERE a.areas IS NOT NULL
)
SELECT {"file_day, " if by_day else ""}user_id, tag, CAST(count(*) AS DOUBLE) AS weight FROM t
WHERE tag IS NOT NULL AND tag NOT IN ('keyword@', 'tradingarea@') GROUP BY ALL
"""


USER_TAGS_SQL = _user_tags_sql("file_day = '20260304'")

TAG_DECAY_MERGE_SQL = f"""
WITH today AS ({_user_tags_sql("file_day = '20260304'")}),
h AS (SELECT user_id, tag, sum(coalesce(weight, 0)) AS hw FROM tag_history GROUP BY 1, 2),
both_sides AS (
  SELECT user_id, tag, weight AS tw, 0.0 AS hw FROM today
  UNION ALL SELECT user_id, tag, 0.0, hw FROM h
)
SELECT user_id, tag, sum(tw) + 0.92 * sum(hw) AS weight FROM both_sides GROUP BY user_id, tag
"""


AD_LOG_REJECT_REASONS_SQL = """
WITH parsed AS (SELECT file_day, line, try(json(line)) AS j, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS core FROM ad_log)
SELECT file_day,
       CASE WHEN core = '' THEN 'empty' WHEN core = 'null' THEN 'null'
            WHEN j IS NOT NULL THEN 'not_object' ELSE 'invalid_json' END AS reason,
       count(*) AS lines
FROM parsed WHERE j IS NULL OR json_type(j) <> 'OBJECT'
GROUP BY ALL
"""

IP_REGION_DISTRIBUTION_SQL = f"""
WITH located AS ({IP_REGION_ENRICH_SQL.replace("SELECT a.session_id,", "SELECT a.file_day, a.session_id,").replace("SELECT session_id, ip,", "SELECT file_day, session_id, ip,")})
SELECT file_day, ip_province, ip_city, count(*) AS requests FROM located GROUP BY ALL
"""


def _rows_of(name: str, statement: str, where: str = "TRUE") -> str:
    return f"SELECT '{name}' AS \"table\", count(*) AS \"rows\" FROM ({statement}) WHERE {where}"


DAILY_AD_PROFILE_RUN_SQL = "\nUNION ALL\n".join(
    [
        _rows_of("ods_adinfo_20260304", AD_LOG_DAILY_LOAD_SQL),
        _rows_of("region_stat_analysis", REGION_DISTRIBUTION_SQL, "file_day = '20260304'"),
        *[
            _rows_of(f"ads_{r}_analysis", AD_DIMENSION_REPORTS_SQL, f"file_day = '20260304' AND report = '{r}'")
            for r in ("region", "app", "device", "network", "isp", "channel")
        ],
        _rows_of("tags_20260304", TAG_DECAY_MERGE_SQL),
    ]
)

_ID_LIST = "[" + ", ".join(f"(j->>'{c}')" for c in IDENTIFIERS) + "]"

USER_IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {PARSED},
requests AS (
  SELECT row_number() OVER () AS rid, {_ID_LIST} AS ids FROM good
  WHERE {_ANY_ID}
),
ids AS (
  SELECT rid, v FROM (SELECT rid, unnest(ids) AS v FROM requests) WHERE v IS NOT NULL AND v <> ''
),
links AS (SELECT DISTINCT a.v AS a, b.v AS b FROM ids a JOIN ids b ON a.rid = b.rid),
reach(v, l) AS (
  SELECT DISTINCT v, v FROM ids
  UNION
  SELECT links.b, reach.l FROM reach JOIN links ON reach.v = links.a
)
SELECT v AS id_value, min(l) AS component FROM reach GROUP BY v
"""


TAG_DECAY_ROLLFORWARD_SQL = f"""
WITH days AS (
  SELECT file_day, row_number() OVER (ORDER BY file_day) AS i, count(*) OVER () AS n
  FROM (SELECT DISTINCT file_day FROM ad_log)
),
daily AS ({_user_tags_sql("TRUE", by_day=True)}),
parts AS (
  SELECT d.user_id, d.tag, d.weight * pow(0.92, days.n - days.i) AS w
  FROM daily d JOIN days ON d.file_day = days.file_day
  UNION ALL
  SELECT user_id, tag, coalesce(weight, 0) * pow(0.92, (SELECT max(n) FROM days)) FROM tag_history
)
SELECT user_id, tag, sum(w) AS weight FROM parts GROUP BY user_id, tag
"""


TAG_TOP_USERS_SQL = f"""
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY weight DESC, user_id) AS rank, user_id, weight
FROM (
  SELECT string_split(tag, '@')[1] AS prefix, user_id, round(sum(weight), 6) AS weight
  FROM ({TAG_DECAY_MERGE_SQL}) GROUP BY ALL
)
QUALIFY rank <= 100
"""

PERSON_TAG_PROFILE_SQL = f"""
SELECT coalesce(component, user_id) AS person_id, tag, sum(weight) AS weight
FROM ({TAG_DECAY_MERGE_SQL}) LEFT JOIN ({USER_IDENTITY_COMPONENTS_SQL}) ON user_id = id_value GROUP BY ALL
"""
