"""Reference SQL (DuckDB dialect) for the report stages, used to test the Spark jobs.

``STAGES_SQL`` is a ``WITH`` prefix over the tables ``report_lines``,
``report_deliveries`` and ``contract_registry`` that defines, independently
of the Spark code, the same stages: ``records``, ``layouts``, ``raw``,
``delivery_checks``, ``ingest``, ``typed``, ``clean`` and ``winners``. Each
query's reference SQL is this prefix followed by its own final ``SELECT``.
"""

from __future__ import annotations

# Unicode white space trimmed from both ends of report values.
_WS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '"
    "||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)"
    "||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)"
    "||chr(8239)||chr(8287)||chr(12288)"
)

# Missing-value tokens: a raw field equal to one of them is null.
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

_FIELDS = "regexp_extract_all(';' || {x}, ';(\"(?:[^\"]|\"\")*\"|[^;]*)', 1)"
_UNQUOTE = (
    "(CASE WHEN regexp_full_match({x}, '\"(?:[^\"]|\"\")*\"') THEN replace({x}[2:-2], '\"\"', '\"') "
    "WHEN {x} = '' THEN NULL ELSE {x} END)"
)
_TEXT = "trim(CASE WHEN {x} IN (" + _TOKENS + ") THEN NULL ELSE {x} END, " + _WS + ")"
_DIGITS = "regexp_full_match({x}, '[+-]?[0-9]+')"
_CANON = (
    "(CASE WHEN starts_with({x}, '-') AND ltrim(substr({x}, 2), '0') <> '' THEN '-' ELSE '' END"
    " || coalesce(nullif(ltrim(regexp_replace({x}, '^[+-]', ''), '0'), ''), '0'))"
)
_NUM = "TRY_CAST({x} AS DOUBLE)"
_YEAR = (
    "(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(" + _NUM + ") AND " + _NUM + " = floor(" + _NUM + ") AND abs(" + _NUM + ") < 9.2e18 "
    "THEN CAST(" + _NUM + " AS BIGINT) END)"
)
_TIME = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{{1,6}})?)?)?"
_DMY_SLASH = "^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})" + _TIME + "$"
_DMY_DASH = "^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}})" + _TIME + "$"
_YMD = "^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})" + _TIME + "$"


def _date_from(pattern: str, y: int, m: int, d: int) -> str:
    return (
        f"(CASE WHEN regexp_matches({{x}}, '{pattern}') THEN TRY_CAST("
        f"regexp_extract({{x}}, '{pattern}', {y}) || '-' || lpad(regexp_extract({{x}}, '{pattern}', {m}), 2, '0')"
        f" || '-' || lpad(regexp_extract({{x}}, '{pattern}', {d}), 2, '0') AS DATE) END)"
    )


_DATE = (
    "coalesce("
    + _date_from(_DMY_SLASH, 3, 2, 1)
    + ", "
    + _date_from(_DMY_DASH, 3, 2, 1)
    + ", "
    + _date_from(_YMD, 1, 2, 3)
    + ")"
)


def _f(template: str, x: str) -> str:
    return template.format(x=x)


STAGES_SQL = f"""
WITH
records AS (SELECT delivery_id, line_no, line AS text FROM report_lines),
layouts AS (
  SELECT delivery_id, names, len(names) AS n_header,
         coalesce(list_position(names, 'cod_cotc'), 0) AS p_code,
         coalesce(list_position(names, 'ano_cotc'), 0) AS p_year,
         coalesce(list_position(names, 'dt_inic_vig'), 0) AS p_start,
         coalesce(list_position(names, 'cod_situ_cotc_atu'), 0) AS p_status,
         list_filter(['ano_cotc', 'cod_cotc', 'dt_inic_vig'], lambda n: NOT list_contains(names, n)) AS missing,
         list_filter(['ano_cotc', 'cod_cotc', 'cod_situ_cotc_atu', 'dt_inic_vig'],
                     lambda n: len(list_filter(names, lambda c: c = n)) > 1) AS dup
  FROM (
    SELECT delivery_id,
           list_transform({_f(_FIELDS, 'text')},
                          lambda f: lower(trim(coalesce({_f(_UNQUOTE, 'f')}, ''), {_WS}))) AS names
    FROM records WHERE line_no = 1
  )
),
data AS (
  SELECT delivery_id, line_no, text, {_f(_FIELDS, 'text')} AS fields
  FROM records WHERE line_no > 1 AND text <> ''
),
raw AS (
  SELECT d.delivery_id, d.line_no, d.text, d.fields, l.names, len(d.fields) AS n_fields, l.n_header,
         CASE WHEN l.p_code > 0 THEN {_f(_UNQUOTE, 'd.fields[l.p_code]')} END AS cod_cotc,
         CASE WHEN l.p_year > 0 THEN {_f(_UNQUOTE, 'd.fields[l.p_year]')} END AS ano_cotc,
         CASE WHEN l.p_start > 0 THEN {_f(_UNQUOTE, 'd.fields[l.p_start]')} END AS dt_inic_vig,
         CASE WHEN l.p_status > 0 THEN {_f(_UNQUOTE, 'd.fields[l.p_status]')} END AS cod_situ_cotc_atu
  FROM data d JOIN layouts l USING (delivery_id)
),
trimmed AS (
  SELECT *, {_f(_TEXT, 'cod_cotc')} AS code_t, {_f(_TEXT, 'ano_cotc')} AS year_t,
         {_f(_TEXT, 'dt_inic_vig')} AS start_t, {_f(_TEXT, 'cod_situ_cotc_atu')} AS status_t
  FROM raw
),
delivery_flags AS (
  SELECT delivery_id, count(*) AS records,
         count(*) FILTER (WHERE n_fields > n_header) AS long_records,
         coalesce(bool_and(code_t IS NULL OR {_f(_DIGITS, 'code_t')}), true) AS codes_numeric,
         coalesce(bool_and(status_t IS NULL OR {_f(_DIGITS, 'status_t')}), true) AS statuses_numeric
  FROM trimmed GROUP BY delivery_id
),
delivery_checks AS (
  SELECT d.delivery_id, d.report_series, d.report_date, d.delivered_at,
         coalesce(l.missing, ['ano_cotc', 'cod_cotc', 'dt_inic_vig']) AS missing_columns,
         coalesce(l.dup, []::VARCHAR[]) AS duplicate_columns,
         coalesce(f.long_records, 0) AS long_records,
         coalesce(f.records, 0) AS records,
         len(coalesce(l.missing, ['x'])) = 0 AND len(coalesce(l.dup, []::VARCHAR[])) = 0
           AND coalesce(f.long_records, 0) = 0 AS accepted,
         coalesce(f.codes_numeric, true) AS codes_numeric,
         coalesce(f.statuses_numeric, true) AS statuses_numeric
  FROM report_deliveries d
  LEFT JOIN layouts l USING (delivery_id)
  LEFT JOIN delivery_flags f USING (delivery_id)
),
ingest AS (
  SELECT t.*, c.report_series, c.report_date, c.delivered_at, c.codes_numeric, c.statuses_numeric
  FROM trimmed t JOIN delivery_checks c USING (delivery_id)
  WHERE c.accepted
),
typed AS (
  SELECT *,
         CASE WHEN codes_numeric AND {_f(_DIGITS, 'code_t')} THEN {_f(_CANON, 'code_t')} ELSE code_t END AS cod_contrato,
         {_f(_YEAR, 'year_t')} AS ano_contrato,
         {_f(_DATE, 'start_t')} AS inicio_vigencia,
         CASE WHEN statuses_numeric AND {_f(_DIGITS, 'status_t')} THEN {_f(_CANON, 'status_t')} ELSE status_t END AS cod_situ
  FROM ingest
),
clean AS (
  SELECT delivery_id, line_no, cod_contrato, ano_contrato, inicio_vigencia, cod_situ,
         report_series, report_date, delivered_at
  FROM typed
  WHERE cod_contrato IS NOT NULL AND cod_contrato <> '' AND ano_contrato IS NOT NULL
    AND inicio_vigencia IS NOT NULL
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cod_contrato, ano_contrato
      ORDER BY report_date DESC, delivered_at DESC, delivery_id DESC, line_no DESC) AS rn
    FROM clean)
  WHERE rn = 1
)
"""


def other_field(name: str) -> str:
    """SQL for the text of one more report column of ``typed``, by header name (the first, if repeated)."""
    position = f"list_position(names, '{name}')"
    raw = f"(CASE WHEN {position} > 0 THEN {_f(_UNQUOTE, f'fields[{position}]')} END)"
    return _f(_TEXT, raw)


def day_first_date(text: str) -> str:
    """SQL for a day-first date read from a text expression."""
    return _f(_DATE, text)
