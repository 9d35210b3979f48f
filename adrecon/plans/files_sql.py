"""Reference SQL (DuckDB dialect) for the catalog and landed-file jobs, over views named
like the tables.  Listings are put in order by a recursive query over the
page-token links, bounded by the number of stored links."""

from adrecon.plans.costing_sql import COST_MATCH_SQL, PLAN_PERIOD_CTES

_LINKS = """links AS (
  SELECT DISTINCT 'profiles' AS kind, '' AS listing_id, request_token, next_page_token
  FROM profile_pages
  UNION ALL
  SELECT DISTINCT 'reports', profile_id, request_token, next_page_token FROM report_pages
  UNION ALL
  SELECT DISTINCT 'files', report_id, request_token, next_page_token FROM file_pages)"""

_CHAIN = """chain AS (
  SELECT kind, listing_id, request_token, next_page_token, 0 AS page_no
  FROM links WHERE request_token IS NULL
  UNION ALL
  SELECT l.kind, l.listing_id, l.request_token, l.next_page_token, c.page_no + 1
  FROM chain c JOIN links l
    ON l.kind = c.kind AND l.listing_id = c.listing_id AND l.request_token = c.next_page_token
  WHERE c.next_page_token IS NOT NULL AND c.next_page_token <> ''
    AND c.page_no < (SELECT count(*) FROM links)),
numbers AS (
  SELECT kind, listing_id, request_token, next_page_token, CAST(min(page_no) AS INTEGER) AS page_no
  FROM chain GROUP BY kind, listing_id, request_token, next_page_token)"""

NUMBERS_WITH = "WITH RECURSIVE {0},\n{1}".format(_LINKS, _CHAIN)


def _match(kind, listing):
    return (
        "n.kind = '{0}' AND n.listing_id = {1} "
        "AND n.request_token IS NOT DISTINCT FROM p.request_token "
        "AND n.next_page_token IS NOT DISTINCT FROM p.next_page_token".format(kind, listing)
    )


_PROFILE_ITEMS = """profile_items AS (
  SELECT n.page_no, unnest(p.items) AS item, generate_subscripts(p.items, 1) - 1 AS pos
  FROM profile_pages p JOIN numbers n ON {0})""".format(_match("profiles", "''"))

_REPORT_ITEMS = """report_items AS (
  SELECT p.profile_id, n.page_no, unnest(p.items) AS item, generate_subscripts(p.items, 1) - 1 AS pos
  FROM report_pages p JOIN numbers n ON {0})""".format(_match("reports", "p.profile_id"))

_FILE_ITEMS = """file_items AS (
  SELECT p.report_id, n.page_no, unnest(p.items) AS item, generate_subscripts(p.items, 1) - 1 AS pos
  FROM file_pages p JOIN numbers n ON {0})""".format(_match("files", "p.report_id"))


def _as_date(text):
    return (
        "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN TRY_CAST({0} AS DATE) END".format(text)
    )


_PROFILES = """profiles AS (
  SELECT page_no, CAST(pos AS INTEGER) AS pos, item.profileId AS profile_id,
         item.userName AS user_name, item.accountId AS account_id
  FROM profile_items)"""

_REPORTS = """reports AS (
  SELECT profile_id, page_no, CAST(pos AS INTEGER) AS pos, item.id AS report_id,
         item."name" AS name, item."type" AS type
  FROM report_items)"""

_FILES = """files AS (
  SELECT report_id, page_no, CAST(pos AS INTEGER) AS pos, item.id AS file_id,
         item.fileName AS file_name, item.status AS status, item.format AS format,
         {start} AS start_date, {end} AS end_date, item.dateRange.endDate AS end_text
  FROM file_items)""".format(
    start=_as_date("item.dateRange.startDate"), end=_as_date("item.dateRange.endDate")
)

_ALL = ",\n".join([NUMBERS_WITH, _PROFILE_ITEMS, _REPORT_ITEMS, _FILE_ITEMS, _PROFILES, _REPORTS, _FILES])

CATALOG_PROFILES_FLATTEN_SQL = _ALL + "\nSELECT * FROM profiles"

CATALOG_REPORTS_FLATTEN_SQL = _ALL + "\nSELECT * FROM reports"

CATALOG_FILES_FLATTEN_SQL = _ALL + "\nSELECT * EXCLUDE (end_text) FROM files"

CATALOG_PAGE_ORDER_SQL = NUMBERS_WITH + """,
pages AS (
  SELECT 'profiles' AS kind, '' AS listing_id, request_token, next_page_token FROM profile_pages
  UNION ALL SELECT 'reports', profile_id, request_token, next_page_token FROM report_pages
  UNION ALL SELECT 'files', report_id, request_token, next_page_token FROM file_pages)
SELECT p.kind, p.listing_id, p.request_token, n.page_no,
       n.page_no IS NOT NULL AND (p.next_page_token IS NULL OR p.next_page_token = '') AS last
FROM pages p LEFT JOIN numbers n
  ON n.kind = p.kind AND n.listing_id = p.listing_id
 AND n.request_token IS NOT DISTINCT FROM p.request_token
 AND n.next_page_token IS NOT DISTINCT FROM p.next_page_token"""

REPORT_FILE_RESOLVE_SQL = _ALL + """,
first_profile AS (
  SELECT account_id, arg_min(profile_id, (page_no, pos, profile_id)) AS profile_id
  FROM profiles WHERE account_id IS NOT NULL GROUP BY account_id),
last_report AS (
  SELECT profile_id, name, arg_max(report_id, (page_no, pos, report_id)) AS report_id
  FROM reports WHERE name IS NOT NULL GROUP BY profile_id, name),
first_file AS (
  SELECT report_id, end_text,
         arg_min({'file_id': file_id, 'status': status, 'file_name': file_name, 'format': format},
                 (page_no, pos, file_id)) AS f
  FROM files WHERE end_text IS NOT NULL GROUP BY report_id, end_text)
SELECT q.request_id, fp.profile_id, lr.report_id, ff.f.file_id AS file_id,
       ff.f.status AS file_status,
       CASE WHEN ff.f IS NOT NULL THEN coalesce(ff.f.status = 'REPORT_AVAILABLE', false) END AS ready,
       CASE WHEN ff.f IS NOT NULL AND coalesce(nullif(ff.f.file_name, ''), ff.f.file_id) IS NOT NULL
            THEN coalesce(nullif(ff.f.file_name, ''), ff.f.file_id)
                 || CASE WHEN ff.f.format = 'CSV' THEN '.csv' ELSE '.xml' END END AS file_name
FROM report_requests q
LEFT JOIN first_profile fp ON fp.account_id = q.account_id
LEFT JOIN last_report lr ON lr.profile_id = fp.profile_id AND lr.name = q.report_name
LEFT JOIN first_file ff ON ff.report_id = lr.report_id
                       AND ff.end_text = strftime(q.end_date, '%Y-%m-%d')"""

REPORT_FILE_FRESHNESS_SQL = _ALL + """,
stats AS (
  SELECT report_id, count(*) AS files,
         count(*) FILTER (WHERE status = 'REPORT_AVAILABLE') AS available,
         count(*) FILTER (WHERE status = 'PROCESSING') AS processing,
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('REPORT_AVAILABLE', 'PROCESSING'))
           AS failed,
         max(end_date) FILTER (WHERE status = 'REPORT_AVAILABLE') AS latest_available_end
  FROM files GROUP BY report_id)
SELECT r.profile_id, r.report_id, r.name, coalesce(s.files, 0) AS files,
       coalesce(s.available, 0) AS available, coalesce(s.processing, 0) AS processing,
       coalesce(s.failed, 0) AS failed, s.latest_available_end
FROM reports r LEFT JOIN stats s ON s.report_id = r.report_id"""


# --- landed files ---------------------------------------------------------
# Lines split at LF (a CR before it dropped, a final line break starting no
# line).  A CSV field is a quoted run with doubled quotes, or text up to the
# next comma; every match carries its terminator (a comma or the end), and
# the fields of a line end at the first match terminated by the end.

_FIELD = """'("(?:[^"]|"")*"|[^,]*)(,|$)'"""


def _lines(where):
    return """files AS (
  SELECT file_id, landed_at,
         CASE WHEN content = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split_regex(regexp_replace(content, '\\r?\\n$', ''), '\\r?\\n') END AS lines
  FROM landed_files WHERE {0}),
numbered AS (
  SELECT file_id, landed_at, len(lines) AS n, unnest(lines) AS line,
         generate_subscripts(lines, 1) AS pos
  FROM files)""".format(where)


_SPLIT = """list_transform(
    regexp_extract_all({line}, {p}, 1)[1:list_position(regexp_extract_all({line}, {p}, 2), '')],
    lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
              THEN replace(x[2:-2], '""', '"') ELSE x END)"""


def _fields(line):
    return _SPLIT.format(line=line, p=_FIELD)


def _date(x):
    return "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({0} AS DATE) END".format(x)


def _long(x):
    return "TRY_CAST(regexp_extract({0}, '^(-?[0-9]+)(\\.0*)?$', 1) AS BIGINT)".format(x)


def _money(x):
    return "TRY_CAST({0} AS DECIMAL(18,4))".format(x)


def _text(x):
    return "nullif({0}, '')".format(x)


_REPORT_COLUMNS = [
    ("date", _date), ("campaign_id", _long), ("campaign", _text), ("placement_id", _long),
    ("placement", _text), ("placement_cost_structure", _text), ("placement_rate", _money),
    ("impressions", _long), ("viewable_impressions", _long), ("clicks", _long),
    ("video_plays", _long), ("video_completions", _long), ("media_cost", _money),
]

_PLAN_COLUMNS = [
    ("snapshot_date", _date), ("month", _text), ("publisher", _text), ("product", _text),
    ("campaign", _text), ("placement", _text), ("placement_number", _text),
    ("cost_method", _text), ("package_type", _text), ("package_id", _long),
    ("adserver_placement_id", _long), ("planned_cost", _money),
    ("planned_impressions", _long), ("placement_rate", _money),
]


def _bind(columns):
    return ", ".join("{0} AS {1}".format(f("c[{0}]".format(i + 1)), name) for i, (name, f) in enumerate(columns))


_REPORTS = "kind = 'delivery_report'"

REPORT_ROWS_WITH = "WITH {0},\nrecords AS (SELECT file_id, {1} AS c FROM numbered WHERE pos >= 13 AND pos <= n - 1)\n".format(
    _lines(_REPORTS), _fields("line")
)

REPORT_INGEST_BATCH_SQL = REPORT_ROWS_WITH + "SELECT file_id, {0} FROM records".format(_bind(_REPORT_COLUMNS))

INCREMENTAL_REPORT_INGEST_SQL = REPORT_INGEST_BATCH_SQL

# The cost match with the rows of all landed reports as its delivery.
REPORT_COST_MATCH_SQL = "{0},\ndelivery AS (SELECT {1} FROM records),\n{2}".format(
    REPORT_ROWS_WITH.rstrip(), _bind(_REPORT_COLUMNS), COST_MATCH_SQL.removeprefix("WITH ")
)

REPORT_READ_BY_CONTENT_SQL = """WITH {0},
records AS (SELECT file_id, {1} AS c FROM numbered)
SELECT file_id, {2} FROM records WHERE {3} IS NOT NULL""".format(
    _lines(_REPORTS), _fields("line"), _bind(_REPORT_COLUMNS), _date("c[1]")
)

PLAN_ROWS_CTE = """{0},
plan_records AS (SELECT file_id, {1} AS c FROM numbered WHERE pos >= 2),
plan_rows AS (SELECT file_id, {2} FROM plan_records)""".format(
    _lines("kind = 'plan_export'"), _fields("line"), _bind(_PLAN_COLUMNS)
)

PLAN_CSV_READ_SQL = "WITH {0}\nSELECT * FROM plan_rows".format(PLAN_ROWS_CTE)

PLAN_LATEST_SNAPSHOT_SQL = """WITH {0},
newest AS (SELECT month, max(snapshot_date) AS s FROM plan_rows
           WHERE snapshot_date IS NOT NULL GROUP BY month)
SELECT p.* EXCLUDE (file_id) FROM plan_rows p JOIN newest n
  ON n.month = p.month AND n.s = p.snapshot_date""".format(PLAN_ROWS_CTE)

_VALUE = "CASE WHEN coalesce({0}, '') = '' THEN 0 ELSE {1} END"

REPORT_FILE_VALIDATION_SQL = """WITH {lines},
parsed AS (
  SELECT file_id, n, pos, line, {fields} AS c,
         len(regexp_extract_all(line, {p}, 1)[1:list_position(regexp_extract_all(line, {p}, 2), '')])
           AS field_count
  FROM numbered),
per_file AS (
  SELECT f.file_id, len(f.lines) AS n,
         bool_or(p.pos = 12 AND p.field_count = 13 AND p.c[1] = 'Date') AS header_ok,
         bool_or(p.pos = len(f.lines) AND starts_with(coalesce(p.c[1], ''), 'Grand Total')) AS total_last,
         bool_or(p.pos >= 13 AND p.pos <= len(f.lines) - 1 AND {data_value} IS NULL) AS bad_value,
         sum(CASE WHEN p.pos >= 13 AND p.pos <= len(f.lines) - 1 THEN {data_value} END) AS data_sum,
         max(CASE WHEN p.pos = len(f.lines) THEN {data_value} END) AS total_value
  FROM files f LEFT JOIN parsed p ON p.file_id = f.file_id
  GROUP BY f.file_id, len(f.lines))
SELECT file_id, CAST(n AS INTEGER) AS lines, CAST(greatest(n - 13, 0) AS INTEGER) AS data_rows,
       coalesce(header_ok, false) AS header_ok,
       n >= 13 AND coalesce(total_last, false) AS total_ok,
       n >= 13 AND coalesce(total_last, false) AND NOT coalesce(bad_value, false)
         AND coalesce(total_value = coalesce(data_sum, 0), false) AS totals_match
FROM per_file""".format(
    lines=_lines(_REPORTS),
    fields=_fields("line"),
    p=_FIELD,
    data_value=_VALUE.format("p.c[8]", _long("p.c[8]")),
)

STREAMING_REPORT_VALIDATION_SQL = REPORT_FILE_VALIDATION_SQL

_LATEST_DAY = """(SELECT max(CAST(timezone('UTC', landed_at) AS DATE)) FROM landed_files
                  WHERE kind = 'delivery_report')"""

DAILY_REFRESH_SQL = """WITH {0},
records AS (SELECT file_id, {1} AS c FROM numbered WHERE pos >= 13 AND pos <= n - 1)
SELECT file_id, {2} FROM records""".format(
    _lines(_REPORTS + " AND CAST(timezone('UTC', landed_at) AS DATE) = " + _LATEST_DAY),
    _fields("line"),
    _bind(_REPORT_COLUMNS),
)

# The daily cost job prices all delivery against the stored plan: every
# plan export's rows, all snapshots together.
DAILY_COST_MATCH_SQL = COST_MATCH_SQL.replace(
    PLAN_PERIOD_CTES,
    PLAN_ROWS_CTE + ",\nplan AS (SELECT * EXCLUDE (file_id) FROM plan_rows)",
    1,
)

# Versions of each placement-month's planned terms across plan snapshots.
PLAN_CHANGE_HISTORY_SQL = """WITH {plan_rows},
snaps AS (SELECT * EXCLUDE (file_id) FROM plan_rows WHERE snapshot_date IS NOT NULL),
per_snapshot AS (
  SELECT month, adserver_placement_id, placement_number, snapshot_date,
         list_sort(list(DISTINCT {{'cost_method': cost_method, 'package_type': package_type,
                                   'package_id': package_id, 'planned_cost': planned_cost,
                                   'planned_impressions': planned_impressions,
                                   'placement_rate': placement_rate}})) AS terms
  FROM snaps GROUP BY month, adserver_placement_id, placement_number, snapshot_date),
following AS (
  SELECT month, snapshot_date,
         lead(snapshot_date) OVER (PARTITION BY month ORDER BY snapshot_date) AS until
  FROM (SELECT DISTINCT month, snapshot_date FROM snaps)),
ordered AS (
  SELECT p.*, f.until, lag(p.terms) OVER w AS prev_terms, lag(f.until) OVER w AS prev_until
  FROM per_snapshot p JOIN following f
    ON f.month IS NOT DISTINCT FROM p.month AND f.snapshot_date = p.snapshot_date
  WINDOW w AS (PARTITION BY p.month, p.adserver_placement_id, p.placement_number
               ORDER BY p.snapshot_date)),
versioned AS (
  SELECT *, count(*) FILTER (prev_terms IS DISTINCT FROM terms OR prev_until IS DISTINCT FROM snapshot_date)
              OVER (PARTITION BY month, adserver_placement_id, placement_number
                    ORDER BY snapshot_date) AS version
  FROM ordered),
versions AS (
  SELECT month, adserver_placement_id, placement_number, version, terms,
         min(snapshot_date) AS valid_from,
         CASE WHEN count(*) = count(until) THEN max(until) END AS valid_to
  FROM versioned GROUP BY month, adserver_placement_id, placement_number, version, terms),
exploded AS (
  SELECT *, valid_to IS NULL AS is_current,
         valid_to IS NOT NULL AND valid_to IS DISTINCT FROM lead(valid_from) OVER (
           PARTITION BY month, adserver_placement_id, placement_number ORDER BY version) AS removed,
         unnest(terms) AS t
  FROM versions)
SELECT month, adserver_placement_id, placement_number, valid_from, valid_to, is_current, removed,
       t.cost_method, t.package_type, t.package_id, t.planned_cost, t.planned_impressions,
       t.placement_rate
FROM exploded""".format(plan_rows=PLAN_ROWS_CTE)
