"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one query over the stored tables registered as views under
their own names (care_claims, pharmacy_claims, claim_file_lines, ...). The
tests run them in DuckDB and compare with the Spark jobs. They are written
for clarity, not speed: the Spark jobs are the implementation.

Shared pieces (cost parts, dictionaries, delivered lines) are composed from
the fragments below.
"""

from __future__ import annotations


def _amount(c: str) -> str:
    return f"(CASE WHEN coalesce({c}, '') = '' THEN 0::DECIMAL(18,2) ELSE CAST({c} AS DECIMAL(18,2)) END)"


def _quantity(c: str) -> str:
    return f"(CASE WHEN coalesce({c}, '') = '' THEN 0 ELSE CAST({c} AS INTEGER) END)"


# Per-claim total t, patient share p and quantity g.
_COST = f"greatest({_amount('bed')}, {_amount('perstus')}) AS t, {_amount('perstus')} AS p, {_quantity('gev')} AS g"

_MONEY = "DECIMAL(18,2)"


def _int32(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') AND length(ltrim(ltrim({c}, '+-'), '0')) <= 10 "
        f"AND TRY_CAST({c} AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(TRY_CAST({c} AS BIGINT) AS VARCHAR) END)"
    )


def _java_split(line: str, sep: str) -> str:
    trimmed = f"regexp_replace({line}, '{sep}+$', '')"
    delim = "chr(9)" if sep == "\\t" else f"'{sep.replace(chr(92), '')}'"
    return f"(CASE WHEN {trimmed} = '' THEN []::VARCHAR[] ELSE string_split({trimmed}, {delim}) END)"


LEGACY_CATALOG_ENTRIES_SQL = f"""
WITH f AS (
  SELECT line_no, string_split(line, ';') AS f FROM legacy_catalog_lines WHERE line_no > 0
), k AS (
  SELECT line_no, replace(f[1], '"', '') AS k0, replace(f[2], '"', '') AS name, replace(f[5], '"', '') AS atc FROM f
)
SELECT line_no, {_int32('k0')} AS product, name, atc FROM k WHERE {_int32('k0')} IS NOT NULL
"""

CURRENT_CATALOG_ENTRIES_SQL = f"""
WITH f AS (
  SELECT line_no, {_java_split('line', chr(92) + 't')} AS f FROM current_catalog_lines WHERE line_no > 0
), p AS (
  SELECT line_no, pos AS position, replace(f[pos + 1], '"', '') AS k0,
         replace(f[2], '"', '') AS name, replace(f[5], '"', '') AS atc
  FROM f, UNNEST([7, 8, 9, 10]) AS t(pos)
)
SELECT line_no, CAST(position AS INTEGER) AS position, {_int32('k0')} AS product, name, atc
FROM p WHERE {_int32('k0')} IS NOT NULL
"""

PROCEDURE_DESCRIPTIONS_SQL = f"""
WITH f AS (SELECT line_no, string_split(line, '|') AS f FROM procedure_lines)
SELECT replace(f[1], '"', '') AS code, arg_max(replace(f[4], '"', ''), line_no) AS description
FROM f GROUP BY 1
"""

# Dictionaries as CTEs: legacy, cur, atc_dict, name_dict, proc_dict.
_DICTS = f"""
legacy AS ({LEGACY_CATALOG_ENTRIES_SQL}),
cur AS ({CURRENT_CATALOG_ENTRIES_SQL}),
legacy_atc AS (
  SELECT product, atc FROM (SELECT product, arg_max(atc, line_no) AS atc FROM legacy GROUP BY product)
  WHERE atc IS DISTINCT FROM '-'),
legacy_name AS (
  SELECT product, name FROM (SELECT product, arg_max(name, line_no) AS name FROM legacy GROUP BY product)
  WHERE name IS DISTINCT FROM '-'),
cur_atc AS (SELECT product, arg_max(atc, line_no * 16 + position) AS atc FROM cur WHERE atc IS NOT NULL GROUP BY product),
cur_name AS (SELECT product, arg_max(name, line_no * 16 + position) AS name FROM cur WHERE name IS NOT NULL GROUP BY product),
atc_dict AS (
  SELECT product, atc FROM cur_atc
  UNION ALL SELECT product, atc FROM legacy_atc WHERE product NOT IN (SELECT product FROM cur_atc)),
name_dict AS (
  SELECT product, name FROM cur_name
  UNION ALL SELECT product, name FROM legacy_name WHERE product NOT IN (SELECT product FROM cur_name)),
proc_dict AS ({PROCEDURE_DESCRIPTIONS_SQL})
"""

ATC_DICTIONARY_SQL = f"WITH {_DICTS} SELECT product, atc FROM atc_dict"
DRUG_NAME_DICTIONARY_SQL = f"WITH {_DICTS} SELECT product, name FROM name_dict"
DICTIONARY_DISAGREEMENTS_SQL = f"""WITH {_DICTS}
SELECT l.product, l.atc AS legacy_atc, c.atc AS current_atc
FROM legacy_atc l JOIN cur_atc c USING (product) WHERE l.atc IS DISTINCT FROM c.atc
"""

CARE_COLUMNS = (
    "lidano, baDat, prestatie, farmprod, bed, gev, hnummer, lnum2, modn, norm2, perstus, "
    "verstrNr, verstrSpec, voorsNr, voorsSpec"
)
PHARMACY_COLUMNS = (
    "lidano, prestatie, farmprod, modn, baDat, dateInd, bed, gev, perstus, lnum1, lnum2, "
    "verstrNr, verstrSpec, voorsNr, voorsSpec, apothekerTia, apothekerSpec"
)
_CARE_REQUIRED = ("lidano", "baDat", "prestatie")
_PHARMACY_REQUIRED = ("lidano", "prestatie", "baDat")


def _cols(columns: str) -> list[str]:
    return [c.strip() for c in columns.split(",")]


def _normalized(columns: str, required: tuple[str, ...]) -> str:
    return ", ".join(c if c in required else f"nullif({c}, '') AS {c}" for c in _cols(columns))


def _formatted(columns: str, rename: dict[str, str] | None = None) -> str:
    rename = rename or {}
    return ", ".join(f"coalesce({c}, '') AS {rename.get(c, c)}" for c in _cols(columns))


NORMALIZED_CARE_CLAIMS_SQL = f"SELECT {_normalized(CARE_COLUMNS, _CARE_REQUIRED)} FROM care_claims"
NORMALIZED_PHARMACY_CLAIMS_SQL = f"SELECT {_normalized(PHARMACY_COLUMNS, _PHARMACY_REQUIRED)} FROM pharmacy_claims"
FORMATTED_CARE_CLAIMS_SQL = f"SELECT {_formatted(CARE_COLUMNS)} FROM care_claims"
FORMATTED_CARE_CLAIMS_COMPAT_SQL = f"SELECT {_formatted(CARE_COLUMNS, {'norm2': 'nom2'})} FROM care_claims"
FORMATTED_PHARMACY_CLAIMS_SQL = f"SELECT {_formatted(PHARMACY_COLUMNS)} FROM pharmacy_claims"

CARE_CLAIMS_OF_MEMBER_PATTERN_SQL = (
    f"SELECT {CARE_COLUMNS} FROM care_claims WHERE regexp_full_match(lidano, 'L1[A-Z0-9]*|L0000000000')"
)
CARE_CLAIMS_IN_DAY_RANGE_SQL = (
    f"SELECT {CARE_COLUMNS} FROM care_claims WHERE baDat >= '20120302' AND baDat <= '20121231'"
)
CARE_CLAIMS_OF_DAY_PATTERN_SQL = (
    f"SELECT {CARE_COLUMNS} FROM care_claims "
    "WHERE regexp_full_match(baDat, '2012.*') AND baDat >= '19000101' AND baDat <= '25000101'"
)
CARE_CLAIMS_OF_COHORT_SQL = (
    f"SELECT {CARE_COLUMNS} FROM care_claims "
    "WHERE lidano IN (SELECT lidano FROM pharmacy_claims WHERE farmprod = '2642619')"
)
PADDED_CARE_CLAIMS_SQL = f"""
SELECT {CARE_COLUMNS} FROM care_claims
UNION ALL
SELECT lidano, d AS baDat, '0' AS prestatie, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT lidano FROM care_claims), (VALUES ('20120101'), ('2161231')) AS v(d)
"""

CARE_CLAIMS_WITH_PROCEDURE_DESCRIPTION_SQL = f"""WITH {_DICTS}
SELECT c.*, coalesce(d.description, '') AS prestatieDesc
FROM care_claims c LEFT JOIN proc_dict d ON c.prestatie = d.code
"""

PHARMACY_CLAIMS_WITH_DRUG_ATTRIBUTES_SQL = f"""WITH {_DICTS}
SELECT c.*, coalesce(a.atc, '') AS atc, coalesce(n.name, '') AS name
FROM pharmacy_claims c LEFT JOIN atc_dict a ON c.farmprod = a.product LEFT JOIN name_dict n ON c.farmprod = n.product
"""

ATC_LINKS_SQL = f"""WITH {_DICTS}
SELECT DISTINCT c.lidano, c.baDat,
  'https://www.whocc.no/atc_ddd_index/?code=' || a.atc || '&showdescription=yes' AS link
FROM pharmacy_claims c JOIN atc_dict a ON c.farmprod = a.product
"""


def _field_case(alias: str, columns: str) -> str:
    whens = " ".join(f"WHEN '{c}' THEN {alias}.{c}" for c in _cols(columns))
    return f"(CASE t.field {whens} END)"


TAGGED_CLAIMS_SQL = f"""
SELECT t.source, c.lidano, c.baDat, t.field, t.code, t.label
FROM care_claims c JOIN claim_tags t ON t.source = 'care' AND {_field_case('c', CARE_COLUMNS)} = t.code
UNION ALL
SELECT t.source, c.lidano, c.baDat, t.field, t.code, t.label
FROM pharmacy_claims c JOIN claim_tags t ON t.source = 'pharmacy' AND {_field_case('c', PHARMACY_COLUMNS)} = t.code
"""

_NOTES = f"""
notes AS (
  SELECT lidano, baDat, 'care' AS section,
         CASE prestatie WHEN '424104' THEN 'bevalling met keizersnede' WHEN '301011' THEN 'tandarts bezoek' END AS text
  FROM care_claims WHERE prestatie IN ('424104', '301011')
  UNION ALL
  SELECT lidano, baDat, 'pharmacy', 'Antithrombotic medication?' FROM pharmacy_claims WHERE farmprod = '2642619'
  UNION ALL
  SELECT c.lidano, c.baDat, 'link', 'https://www.whocc.no/atc_ddd_index/?code=' || a.atc || '&showdescription=yes'
  FROM pharmacy_claims c JOIN atc_dict a ON c.farmprod = a.product
)"""

INTERPRETED_DAYS_SQL = f"WITH {_DICTS}, {_NOTES} SELECT DISTINCT lidano, baDat, section, text FROM notes"
INTERPRETED_SAMPLE_DAY_SQL = (
    f"WITH {_DICTS}, {_NOTES} SELECT DISTINCT section, text FROM notes "
    "WHERE lidano = 'L0000000000' AND baDat = '20150615'"
)

SPLIT_CLAIM_AMOUNTS_SQL = f"""
WITH c AS (
  SELECT 'care' AS source, lidano, baDat, prestatie, farmprod, {_COST} FROM care_claims
  UNION ALL SELECT 'pharmacy', lidano, baDat, prestatie, farmprod, {_COST} FROM pharmacy_claims)
SELECT source, lidano, baDat, prestatie, farmprod, CAST(t AS {_MONEY}) AS totaal, CAST(t - p AS {_MONEY}) AS ziv,
       CAST(g AS INTEGER) AS gev
FROM c
"""


def _daily(compat: bool) -> str:
    patient, insurer = ("sum((t - p) * g)", "sum(p * g)") if compat else ("sum(p * g)", "sum((t - p) * g)")
    return f"""
WITH c AS (
  SELECT 'care' AS source, lidano, baDat, {_COST} FROM care_claims
  UNION ALL SELECT 'pharmacy', lidano, baDat, {_COST} FROM pharmacy_claims)
SELECT source, lidano, baDat, CAST(sum(t * g) AS {_MONEY}) AS totaal, CAST({patient} AS {_MONEY}) AS perstus,
       CAST({insurer} AS {_MONEY}) AS ziv
FROM c GROUP BY source, lidano, baDat
"""


DAILY_AMOUNTS_SQL = _daily(False)
DAILY_AMOUNTS_COMPAT_SQL = _daily(True)

MEMBER_YEAR_COSTS_SQL = f"""
WITH c AS (
  SELECT 'care' AS source, lidano, substr(baDat, 1, 4) AS year, {_COST} FROM care_claims
  UNION ALL SELECT 'pharmacy', lidano, substr(baDat, 1, 4), {_COST} FROM pharmacy_claims)
SELECT source, lidano, year, CAST(count(*) AS BIGINT) AS claims, CAST(sum(t * g) AS {_MONEY}) AS totaal,
       CAST(sum(p * g) AS {_MONEY}) AS perstus, CAST(sum((t - p) * g) AS {_MONEY}) AS ziv
FROM c GROUP BY ALL
"""


def _events(table: str, columns: str, where: str, compat: bool = False) -> str:
    out = []
    for c in _cols(columns):
        if c in ("bed", "perstus"):
            continue
        if c == "gev":
            out.append(f"CAST({_quantity('c.gev')} AS INTEGER) AS gev")
        elif c == "norm2" and compat:
            continue
        else:
            out.append(f"coalesce(c.{c}, '') AS {c}")
    t = f"greatest({_amount('c.bed')}, {_amount('c.perstus')})"
    out += [
        "coalesce(d.description, '') AS prestatieDesc",
        "coalesce(a.atc, '') AS atc",
        "coalesce(n.name, '') AS name",
        f"CAST({t} AS {_MONEY}) AS totaal",
        f"CAST({t} - {_amount('c.perstus')} AS {_MONEY}) AS ziv",
    ]
    if compat:
        out.append("coalesce(c.norm2, '') AS nom2")
    return f"""WITH {_DICTS}
SELECT {', '.join(out)}
FROM {table} c LEFT JOIN proc_dict d ON c.prestatie = d.code
LEFT JOIN atc_dict a ON c.farmprod = a.product LEFT JOIN name_dict n ON c.farmprod = n.product
{where}
"""


_SAMPLE_DAY = "WHERE c.lidano = 'L0000000000' AND c.baDat = '20150615'"
CARE_EVENTS_SQL = _events("care_claims", CARE_COLUMNS, _SAMPLE_DAY)
CARE_EVENTS_COMPAT_SQL = _events("care_claims", CARE_COLUMNS, _SAMPLE_DAY, compat=True)
CARE_EVENTS_ALL_DAYS_SQL = _events("care_claims", CARE_COLUMNS, "")
PHARMACY_EVENTS_SQL = _events("pharmacy_claims", PHARMACY_COLUMNS, _SAMPLE_DAY)
PHARMACY_EVENTS_ALL_DAYS_SQL = _events("pharmacy_claims", PHARMACY_COLUMNS, "")

_PHASE = """CASE WHEN hospital AND NOT prev AND nxt THEN 'firstDay'
  WHEN hospital AND prev AND nxt THEN 'midDay'
  WHEN hospital AND prev AND NOT nxt THEN 'lastDay'
  WHEN hospital THEN '1day' END"""


def _care_days(claims: str) -> str:
    return f"""
c AS (SELECT lidano, baDat, coalesce(hnummer, '') <> '' AS h, {_COST} FROM {claims}),
d AS (SELECT lidano, baDat, bool_or(h) AS hospital, sum(t * g) AS tt, sum(p * g) AS pp FROM c GROUP BY lidano, baDat),
w AS (SELECT *,
        coalesce(lag(hospital) OVER (PARTITION BY lidano ORDER BY baDat), false) AS prev,
        coalesce(lead(hospital) OVER (PARTITION BY lidano ORDER BY baDat), false) AS nxt FROM d),
gw AS (SELECT *,
        lag(hospital) OVER (ORDER BY lidano, baDat) AS prev_g,
        lead(hospital) OVER (ORDER BY lidano, baDat) AS nxt_g FROM d)"""


FLAGGED_HOSPITAL_DAYS_SQL = (
    "SELECT lidano, baDat, bool_or(coalesce(hnummer, '') <> '') AS hospital FROM care_claims GROUP BY lidano, baDat"
)
HOSPITAL_STAY_PHASES_SQL = f"WITH {_care_days('care_claims')} SELECT lidano, baDat, hospital, {_PHASE} AS phase FROM w"
HOSPITAL_STAY_PHASES_COMPAT_SQL = f"""WITH {_care_days('care_claims')}
SELECT lidano, baDat, hospital, {_PHASE.replace('prev', 'prev_g').replace('nxt', 'nxt_g')} AS phase
FROM gw WHERE prev_g IS NOT NULL AND nxt_g IS NOT NULL
"""


def _care_timeline(claims: str, where: str = "") -> str:
    return f"""WITH {_care_days(claims)}
SELECT lidano, baDat AS date, hospital, {_PHASE} AS phase, CAST(tt AS {_MONEY}) AS totaal,
       CAST(pp AS {_MONEY}) AS perstus, CAST(tt - pp AS {_MONEY}) AS ziv
FROM w {where}
"""


CARE_TIMELINE_SQL = _care_timeline("care_claims")
CARE_TIMELINE_COMPAT_SQL = f"""WITH {_care_days('care_claims')}
SELECT lidano, baDat AS date, hospital, {_PHASE.replace('prev', 'prev_g').replace('nxt', 'nxt_g')} AS phase,
       CAST(tt AS {_MONEY}) AS totaal, CAST(tt - pp AS {_MONEY}) AS perstus, CAST(pp AS {_MONEY}) AS ziv
FROM gw WHERE prev_g IS NOT NULL AND nxt_g IS NOT NULL
"""
CARE_TIMELINE_FILTERED_SQL = _care_timeline(
    "care_claims",
    "WHERE regexp_full_match(lidano, 'L1[A-Z0-9]*|L0000000000') AND baDat >= '20120302' AND baDat <= '20131231' "
    "AND regexp_full_match(baDat, '201[23].*')",
)

HOSPITAL_STAY_EPISODES_SQL = f"""WITH {_care_days('care_claims')},
r AS (SELECT *, sum(CASE WHEN hospital AND NOT prev THEN 1 ELSE 0 END)
        OVER (PARTITION BY lidano ORDER BY baDat ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM w)
SELECT lidano, min(baDat) AS first_day, max(baDat) AS last_day, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(tt) AS {_MONEY}) AS totaal, CAST(sum(pp) AS {_MONEY}) AS perstus, CAST(sum(tt - pp) AS {_MONEY}) AS ziv
FROM r WHERE hospital GROUP BY lidano, run
"""

HOSPITAL_DAYS_PER_MEMBER_YEAR_SQL = f"""WITH {_care_days('care_claims')}
SELECT lidano, substr(baDat, 1, 4) AS year, CAST(count(*) AS BIGINT) AS hospital_days,
       CAST(count(*) FILTER (WHERE {_PHASE} IN ('firstDay', '1day')) AS BIGINT) AS stays
FROM w WHERE hospital GROUP BY ALL
"""


def _pharmacy_timeline(claims: str, where: str = "", compat: bool = False) -> str:
    patient, insurer = ("sum((t - p) * g)", "sum(p * g)") if compat else ("sum(p * g)", "sum((t - p) * g)")
    return f"""
WITH c AS (SELECT lidano, baDat, {_COST} FROM {claims} {where})
SELECT lidano, baDat AS date, CAST(count(*) AS BIGINT) AS claims, CAST(sum(t * g) AS {_MONEY}) AS totaal,
       CAST({patient} AS {_MONEY}) AS perstus, CAST({insurer} AS {_MONEY}) AS ziv
FROM c GROUP BY lidano, baDat
"""


PHARMACY_TIMELINE_SQL = _pharmacy_timeline("pharmacy_claims")
PHARMACY_TIMELINE_COMPAT_SQL = _pharmacy_timeline("pharmacy_claims", compat=True)
PHARMACY_TIMELINE_FILTERED_SQL = _pharmacy_timeline(
    "pharmacy_claims",
    "WHERE regexp_full_match(lidano, 'L1[A-Z0-9]*|L0000000000') AND baDat >= '20110101' AND baDat <= '20121205' "
    "AND regexp_full_match(baDat, '2011.*')",
)
PHARMACY_ACTIVITY_SQL = """
SELECT lidano, baDat AS date, CAST(count(*) AS BIGINT) AS claims
FROM pharmacy_claims WHERE lidano = 'L0000000000' GROUP BY lidano, baDat
"""

_CLASSES = """
classes AS (
  SELECT substr(c.baDat, 1, 4) AS year, c.lidano, coalesce(a.atc, 'NA') AS atc
  FROM pharmacy_claims c LEFT JOIN atc_dict a ON c.farmprod = a.product)"""

YEARLY_DRUG_BASKETS_SQL = f"WITH {_DICTS}, {_CLASSES} SELECT year, lidano, list_sort(list(atc)) AS atcs FROM classes GROUP BY year, lidano"

_BUILTIN_COMMENTS = """list_filter([
    CASE WHEN list_contains(atcs, 'N02BA01') THEN 'Test filter with known ATC code N02BA01' END,
    CASE WHEN list_contains(atcs, 'J01EE01') AND (list_contains(atcs, 'B01AA04') OR list_contains(atcs, 'B01AA07'))
         THEN 'Effect van coumarines wordt versterkt met risico op bloeding' END], lambda x: x IS NOT NULL)"""

SCREENED_DRUG_COMBINATIONS_SQL = f"""WITH {_DICTS}, {_CLASSES},
b AS (SELECT year, lidano, list(atc) AS atcs FROM classes GROUP BY year, lidano)
SELECT year, lidano, {_BUILTIN_COMMENTS} AS comments FROM b
"""
SCREENED_DRUG_COMBINATIONS_MATCHES_SQL = (
    f"SELECT * FROM ({SCREENED_DRUG_COMBINATIONS_SQL}) WHERE len(comments) > 0"
)

_RULE_MATCHES = """
codes AS (SELECT DISTINCT year, lidano, atc FROM classes),
rules_g AS (SELECT rule_id, count(DISTINCT group_no) AS ng, min(rule_order) AS ro, min(comment) AS cm
            FROM interaction_rules GROUP BY rule_id),
hits AS (SELECT c.year, c.lidano, r.rule_id, count(DISTINCT r.group_no) AS nh
         FROM codes c JOIN interaction_rules r ON c.atc = r.atc GROUP BY ALL),
m AS (SELECT h.year, h.lidano, g.rule_id, g.ro, g.cm FROM hits h JOIN rules_g g USING (rule_id) WHERE h.nh = g.ng)"""

SCREENED_BASKETS_SQL = f"""WITH {_DICTS}, {_CLASSES}, {_RULE_MATCHES},
b AS (SELECT DISTINCT year, lidano FROM classes)
SELECT b.year, b.lidano,
  coalesce(list(m.rule_id ORDER BY m.ro, m.rule_id) FILTER (WHERE m.rule_id IS NOT NULL), []::VARCHAR[]) AS rule_ids,
  coalesce(list(m.cm ORDER BY m.ro, m.rule_id) FILTER (WHERE m.rule_id IS NOT NULL), []::VARCHAR[]) AS comments
FROM b LEFT JOIN m ON b.year = m.year AND b.lidano = m.lidano
GROUP BY b.year, b.lidano
"""

SCREENING_SUMMARY_SQL = f"""WITH {_DICTS}, {_CLASSES}, {_RULE_MATCHES}
SELECT year, rule_id, min(cm) AS comment, CAST(count(*) AS BIGINT) AS members FROM m GROUP BY year, rule_id
"""

DATASET_INFO_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM (SELECT lidano FROM care_claims UNION SELECT lidano FROM pharmacy_claims)) AS n_persons,
       (SELECT CAST(count(*) AS BIGINT) FROM care_claims) AS nrGezo,
       (SELECT CAST(count(*) AS BIGINT) FROM pharmacy_claims) AS nrFarma
"""
MEMBERS_SQL = "SELECT lidano FROM care_claims UNION SELECT lidano FROM pharmacy_claims"

PROCEDURE_USAGE_SQL = f"""WITH {_DICTS},
c AS (SELECT prestatie, lidano, {_COST} FROM care_claims),
u AS (SELECT prestatie, CAST(count(*) AS BIGINT) AS claims, CAST(count(DISTINCT lidano) AS BIGINT) AS members,
             CAST(sum(t * g) AS {_MONEY}) AS totaal FROM c GROUP BY prestatie)
SELECT u.prestatie, coalesce(d.description, '') AS description, claims, members, totaal
FROM u LEFT JOIN proc_dict d ON u.prestatie = d.code
"""

DRUG_CLASS_USAGE_SQL = f"""WITH {_DICTS},
c AS (SELECT substr(c.baDat, 1, 4) AS year, coalesce(a.atc, 'NA') AS atc, c.lidano,
             greatest({_amount('c.bed')}, {_amount('c.perstus')}) AS t, {_quantity('c.gev')} AS g
      FROM pharmacy_claims c LEFT JOIN atc_dict a ON c.farmprod = a.product)
SELECT year, atc, CAST(count(*) AS BIGINT) AS claims, CAST(count(DISTINCT lidano) AS BIGINT) AS members,
       CAST(sum(t * g) AS {_MONEY}) AS totaal
FROM c GROUP BY year, atc
"""

UNRESOLVED_DRUG_PRODUCTS_SQL = f"""WITH {_DICTS},
u AS (SELECT farmprod, CAST(count(*) AS BIGINT) AS claims, CAST(count(DISTINCT lidano) AS BIGINT) AS members
      FROM pharmacy_claims WHERE coalesce(farmprod, '') <> '' AND farmprod NOT IN (SELECT product FROM atc_dict)
      GROUP BY farmprod)
SELECT farmprod, claims, members, coalesce({_int32('farmprod')} IN (SELECT product FROM atc_dict), false) AS resolves_unpadded
FROM u
"""


def _loaded_lines(kind: str, columns: str, n_required: int) -> str:
    out = []
    for i, c in enumerate(_cols(columns)):
        v = f"f[{i + 1}]"
        out.append(f"{v} AS {c}" if i < n_required else f"nullif({v}, '') AS {c}")
    return f"""
WITH l AS (
  SELECT {_java_split('line', chr(92) + 't')} AS f FROM claim_file_lines
  WHERE line_no > 0 AND starts_with(file, '{kind}_'))
SELECT {', '.join(out)} FROM l WHERE len(f) >= {n_required}
"""


LOADED_CARE_CLAIMS_SQL = _loaded_lines("care", CARE_COLUMNS, 3)
LOADED_PHARMACY_CLAIMS_SQL = _loaded_lines("pharmacy", PHARMACY_COLUMNS, 5)


def _bad(v: str, pattern: str) -> str:
    return f"(coalesce({v} <> '', false) AND NOT coalesce(regexp_full_match({v}, '{pattern}'), false))"


_AMOUNT_RE = r"-?[0-9]+(\.[0-9]+)?"
_QUANTITY_RE = "-?[0-9]+"

_CHECKED = f"""
checked_raw AS (
  SELECT file, line_no, received_at, line,
         CASE WHEN starts_with(file, 'care_') THEN 'care' WHEN starts_with(file, 'pharmacy_') THEN 'pharmacy' END AS kind,
         regexp_replace(line, '\\r$', '') AS t, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
  FROM claim_file_lines WHERE line_no > 0),
checked AS (
  SELECT *, reason IS NULL AS valid FROM (
    SELECT *, CASE
      WHEN t = '' THEN 'blank'
      WHEN len(f) < (CASE kind WHEN 'care' THEN 3 ELSE 5 END) THEN 'short'
      WHEN kind = 'care' AND ({_bad('f[5]', _AMOUNT_RE)} OR {_bad('f[11]', _AMOUNT_RE)} OR {_bad('f[6]', _QUANTITY_RE)}) THEN 'bad_number'
      WHEN kind <> 'care' AND ({_bad('f[7]', _AMOUNT_RE)} OR {_bad('f[9]', _AMOUNT_RE)} OR {_bad('f[8]', _QUANTITY_RE)}) THEN 'bad_number'
    END AS reason FROM checked_raw)),
delivered AS (
  SELECT * FROM checked QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY received_at) = 1)"""

VALIDATED_DELIVERIES_SQL = f"WITH {_CHECKED} SELECT file, line_no, timezone('UTC', received_at) AS received_at, kind, valid, reason FROM checked"
FIRST_DELIVERIES_SQL = (
    f"WITH {_CHECKED} SELECT file, line_no, timezone('UTC', received_at) AS received_at, kind, valid, reason FROM delivered"
)


def _delivered_claims(kind: str, columns: str) -> str:
    fields = ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(_cols(columns)))
    return f"SELECT {fields} FROM delivered WHERE valid AND kind = '{kind}'"


DELIVERED_CARE = f"{_CHECKED}, delivered_care AS ({_delivered_claims('care', CARE_COLUMNS)})"
DELIVERED_PHARMACY = f"{_CHECKED}, delivered_pharmacy AS ({_delivered_claims('pharmacy', PHARMACY_COLUMNS)})"

DELIVERED_CLAIMS = f"{DELIVERED_CARE}, delivered_pharmacy AS ({_delivered_claims('pharmacy', PHARMACY_COLUMNS)})"

INGESTED_CARE_STORE_SQL = (
    f"WITH {DELIVERED_CARE} SELECT {CARE_COLUMNS} FROM care_claims UNION ALL SELECT {CARE_COLUMNS} FROM delivered_care"
)
DELIVERED_CARE_TIMELINE_SQL = _care_timeline("delivered_care").replace("WITH ", f"WITH {DELIVERED_CARE},", 1)
MERGED_CARE_TIMELINE_SQL = _care_timeline("merged_care").replace(
    "WITH ",
    f"WITH {DELIVERED_CARE}, merged_care AS (SELECT {CARE_COLUMNS} FROM care_claims "
    f"UNION ALL SELECT {CARE_COLUMNS} FROM delivered_care),",
    1,
)
DELIVERED_PHARMACY_TIMELINE_SQL = _pharmacy_timeline("delivered_pharmacy").replace(
    "WITH ", f"WITH {DELIVERED_PHARMACY},", 1
)
DELIVERED_SCREENING_SQL = SCREENED_DRUG_COMBINATIONS_SQL.replace(
    "FROM pharmacy_claims c", "FROM delivered_pharmacy c"
).replace("WITH ", f"WITH {DELIVERED_PHARMACY},", 1)

DELIVERY_LAG_SUMMARY_SQL = f"""WITH {_CHECKED},
d AS (SELECT kind, CASE kind WHEN 'care' THEN f[2] ELSE f[5] END AS day_text,
             CAST(timezone('UTC', received_at) AS DATE) AS rd
      FROM delivered WHERE valid),
ok AS (SELECT kind, rd, TRY_STRPTIME(day_text, '%Y%m%d')::DATE AS day FROM d
       WHERE regexp_full_match(day_text, '[0-9]{{8}}') AND strftime(TRY_STRPTIME(day_text, '%Y%m%d'), '%Y%m%d') = day_text)
SELECT kind, strftime(rd, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(min(rd - day) AS INTEGER) AS min_lag, CAST(max(rd - day) AS INTEGER) AS max_lag,
       avg(rd - day) AS mean_lag
FROM ok GROUP BY ALL
"""

PUBLISHED_DATASET_SIZES_SQL = f"""WITH {_DICTS}
SELECT 'care_claims' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM care_claims
UNION ALL SELECT 'pharmacy_claims', CAST(count(*) AS BIGINT) FROM pharmacy_claims
UNION ALL SELECT 'care_history', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT lidano, baDat FROM care_claims)
UNION ALL SELECT 'pharmacy_history', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT lidano, baDat FROM pharmacy_claims)
UNION ALL SELECT 'atc_dictionary', CAST(count(*) AS BIGINT) FROM atc_dict
UNION ALL SELECT 'name_dictionary', CAST(count(*) AS BIGINT) FROM name_dict
UNION ALL SELECT 'procedure_dictionary', CAST(count(*) AS BIGINT) FROM proc_dict
"""


def _rejected(kind: str) -> str:
    n_required = 3 if kind == "care" else 5
    return f"""
SELECT '{kind}' AS kind, file, line_no, timezone('UTC', received_at) AS received_at, CASE WHEN line = '' THEN 'blank' ELSE 'short' END AS reason
FROM (SELECT *, {_java_split('line', chr(92) + 't')} AS f FROM claim_file_lines
      WHERE line_no > 0 AND starts_with(file, '{kind}_'))
WHERE len(f) < {n_required}
"""


REJECTED_CLAIM_LINES_SQL = _rejected("care") + " UNION ALL " + _rejected("pharmacy")


HOSPITAL_READMISSIONS_SQL = f"""WITH {_care_days('care_claims')},
h AS (SELECT *, TRY_STRPTIME(baDat, '%Y%m%d')::DATE AS day FROM w
      WHERE hospital AND lidano <> 'L0000000000' AND regexp_full_match(baDat, '[0-9]{{8}}')
        AND strftime(TRY_STRPTIME(baDat, '%Y%m%d'), '%Y%m%d') = baDat),
g AS (SELECT *, CAST(day - lag(day) OVER (PARTITION BY lidano ORDER BY day) AS INTEGER) AS apart FROM h),
r AS (SELECT *, count(*) FILTER (WHERE apart IS NULL OR apart > 3) OVER (PARTITION BY lidano ORDER BY day) AS run FROM g),
a AS (SELECT lidano, min(baDat) AS first_day, max(baDat) AS last_day, CAST(count(*) AS BIGINT) AS days,
             CAST(sum(tt) AS {_MONEY}) AS totaal
      FROM r GROUP BY lidano, run),
p AS (SELECT *, lag(last_day) OVER (PARTITION BY lidano ORDER BY first_day) AS previous_last_day FROM a)
SELECT lidano, first_day, last_day, days, totaal, previous_last_day,
       CAST(strptime(first_day, '%Y%m%d')::DATE - strptime(previous_last_day, '%Y%m%d')::DATE AS INTEGER) AS gap_days,
       coalesce(strptime(first_day, '%Y%m%d')::DATE - strptime(previous_last_day, '%Y%m%d')::DATE <= 30, false) AS readmission
FROM p
"""


YEARLY_POLYPHARMACY_SQL = f"""WITH {_DICTS}, {_CLASSES}
SELECT year, lidano, CAST(count(*) AS BIGINT) AS claims,
       CAST(count(DISTINCT atc) FILTER (WHERE atc NOT IN ('NA', '-', '')) AS BIGINT) AS classes,
       count(DISTINCT atc) FILTER (WHERE atc NOT IN ('NA', '-', '')) >= 5 AS polypharmacy
FROM classes WHERE lidano <> 'L0000000000' GROUP BY year, lidano
"""

YEARLY_DRUG_CLASS_COUNTS_SQL = f"""WITH {_DICTS}, {_CLASSES}
SELECT year, lidano, atc, CAST(count(*) AS BIGINT) AS claims FROM classes GROUP BY year, lidano, atc
"""


def _day(c: str) -> str:
    """A text day as a date, NULL when it is no real yyyyMMdd day."""
    parsed = f"TRY_STRPTIME({c}, '%Y%m%d')"
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') AND strftime({parsed}, '%Y%m%d') = {c} THEN {parsed}::DATE END)"


_LINKED = "lidano <> 'L0000000000' AS linked"

_DISPENSED = f"""
dispensed AS (
  SELECT lidano, farmprod, {_day('baDat')} AS day, atc FROM pharmacy_claims JOIN atc_dict ON farmprod = product
  WHERE {_day('baDat')} IS NOT NULL)"""

DATED_INTERACTION_ALERTS_SQL = f"""WITH {_DICTS}, {_DISPENSED},
days AS (SELECT DISTINCT lidano, day, rule_id FROM dispensed JOIN interaction_rules USING (atc)),
recent AS (
  SELECT t.lidano, t.day, t.rule_id, r.group_no, r.atc
  FROM days t JOIN interaction_rules r USING (rule_id)
  JOIN (SELECT DISTINCT lidano, day, atc FROM dispensed) d
    ON d.lidano = t.lidano AND d.atc = r.atc AND d.day BETWEEN t.day - 89 AND t.day),
rule AS (SELECT rule_id, min(comment) AS comment, count(DISTINCT group_no) AS groups FROM interaction_rules GROUP BY rule_id)
SELECT lidano, strftime(day, '%Y%m%d') AS date, rule_id, any_value(comment) AS comment, list_sort(list(DISTINCT atc)) AS atcs, {_LINKED}
FROM recent JOIN rule USING (rule_id) GROUP BY lidano, day, rule_id HAVING count(DISTINCT group_no) = any_value(groups)
"""

_STAYS = f"""
stays AS (SELECT lidano, first_day, last_day, {_day('first_day')} AS f, {_day('last_day')} AS l FROM ({HOSPITAL_STAY_EPISODES_SQL}))"""

MEDICATION_CHANGES_SQL = f"""WITH {_DICTS}, {_DISPENSED}, {_STAYS},
near AS (
  SELECT s.lidano, first_day, last_day, atc, count(*) FILTER (WHERE day < f) AS before, count(*) FILTER (WHERE day > l) AS after
  FROM stays s JOIN dispensed d ON s.lidano = d.lidano AND (day BETWEEN f - 90 AND f - 1 OR day BETWEEN l + 1 AND l + 90)
  WHERE atc NOT IN ('', '-') AND f IS NOT NULL AND l IS NOT NULL GROUP BY ALL)
SELECT lidano, first_day, last_day, atc, before, after,
       CASE WHEN before = 0 THEN 'started' WHEN after = 0 THEN 'stopped' ELSE 'continued' END AS change, {_LINKED}
FROM near
"""

LAST_DRUGS_BEFORE_ADMISSION_SQL = f"""WITH {_DICTS}, {_DISPENSED}, {_STAYS},
latest AS (
  SELECT s.lidano, first_day, f, atc, max(day) AS day FROM stays s JOIN dispensed d ON s.lidano = d.lidano AND day < f
  WHERE atc NOT IN ('', '-') GROUP BY ALL)
SELECT l.lidano, first_day, l.atc, strftime(day, '%Y%m%d') AS last_dispensed, CAST(f - day AS INTEGER) AS days_before,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name <> '')), []) AS drugs, l.lidano <> 'L0000000000' AS linked
FROM latest l JOIN dispensed d USING (lidano, atc, day) LEFT JOIN name_dict ON farmprod = product
GROUP BY l.lidano, first_day, f, l.atc, day
"""

CODISPENSED_DRUG_CLASSES_SQL = f"""WITH {_DICTS}, {_CLASSES},
c AS (SELECT DISTINCT year, lidano, atc FROM classes WHERE atc NOT IN ('NA', '-', '')),
one AS (SELECT year, atc, count(*) AS m FROM c GROUP BY ALL),
every AS (SELECT year, count(DISTINCT lidano) AS n FROM c GROUP BY year),
two AS (SELECT a.year, a.atc AS atc_1, b.atc AS atc_2, count(*) AS members
        FROM c a JOIN c b ON a.year = b.year AND a.lidano = b.lidano AND a.atc < b.atc GROUP BY ALL)
SELECT two.*, x.m AS members_1, y.m AS members_2, members * n / CAST(x.m * y.m AS DOUBLE) AS lift
FROM two JOIN one x ON x.year = two.year AND x.atc = atc_1 JOIN one y ON y.year = two.year AND y.atc = atc_2
JOIN every ON every.year = two.year
"""

COST_CUBE_SQL = f"""WITH {_DICTS},
both_sources AS (
  SELECT 'care' AS source, lidano, baDat, farmprod, {_COST} FROM care_claims
  UNION ALL SELECT 'pharmacy', lidano, baDat, farmprod, {_COST} FROM pharmacy_claims),
c AS (SELECT substr(baDat, 1, 4) AS year, source, coalesce(atc, 'NA') AS atc, lidano, t, p, g
      FROM both_sources LEFT JOIN atc_dict ON farmprod = product)
SELECT year, source, atc, count(*) AS claims, count(DISTINCT lidano) AS members, CAST(sum(t * g) AS {_MONEY}) AS totaal,
       CAST(sum(p * g) AS {_MONEY}) AS perstus, CAST(sum((t - p) * g) AS {_MONEY}) AS ziv
FROM c GROUP BY CUBE (year, source, atc) HAVING count(*) > 0
"""


def _repeated(source: str, columns: str) -> str:
    return f"""
SELECT '{source}' AS source, lidano, baDat, prestatie, farmprod, verstrNr, n AS copies,
       CAST((n - 1) * t * g AS {_MONEY}) AS extra_totaal, CAST((n - 1) * (t - p) * g AS {_MONEY}) AS extra_ziv
FROM (SELECT *, {_COST} FROM (SELECT {_formatted(columns)}, count(*) AS n FROM {source}_claims GROUP BY ALL) WHERE n > 1)
"""


REPEATED_CLAIMS_SQL = _repeated("care", CARE_COLUMNS) + " UNION ALL " + _repeated("pharmacy", PHARMACY_COLUMNS)

UNUSUAL_PRESCRIBERS_SQL = f"""WITH {_DICTS},
c AS (SELECT voorsNr, atc[1] AS drug_group FROM pharmacy_claims JOIN atc_dict ON farmprod = product
      WHERE coalesce(voorsNr, '') <> '' AND atc NOT IN ('', '-')),
who AS (SELECT voorsNr, CAST(count(*) AS DOUBLE) AS n FROM c GROUP BY ALL HAVING count(*) >= 10),
shares AS (SELECT drug_group, count(*) / sum(count(*)) OVER () AS p FROM c JOIN who USING (voorsNr) GROUP BY drug_group),
own AS (SELECT voorsNr, drug_group, count(*) AS k FROM c GROUP BY ALL),
z AS (SELECT voorsNr, drug_group, coalesce(k, 0) AS claims, n * p AS expected,
             CASE WHEN p < 1 THEN (coalesce(k, 0) - n * p) / sqrt(n * p * (1 - p)) END AS z
      FROM who CROSS JOIN shares LEFT JOIN own USING (voorsNr, drug_group)),
m AS (SELECT *, median(z) OVER (PARTITION BY drug_group) AS m FROM z),
d AS (SELECT *, median(abs(z - m)) OVER (PARTITION BY drug_group) AS d FROM m),
s AS (SELECT *, CASE WHEN d > 0 THEN (z - m) / (1.4826 * d) END AS score FROM d)
SELECT voorsNr, drug_group, claims, expected, score, coalesce(score > 3.5, false) AS unusual FROM s
"""

MEMBER_HISTORY_SQL = f"""WITH {_DICTS}, {_care_days('care_claims')},
sold AS (SELECT lidano, baDat, atc, name, {_COST}
         FROM pharmacy_claims LEFT JOIN atc_dict a ON farmprod = a.product LEFT JOIN name_dict n ON farmprod = n.product),
sold_days AS (SELECT lidano, baDat, sum(t * g) AS tt, sum(p * g) AS pp,
                     list_sort(list(DISTINCT atc) FILTER (WHERE atc <> '')) AS atcs,
                     list_sort(list(DISTINCT name) FILTER (WHERE name <> '')) AS drugs FROM sold GROUP BY ALL),
done AS (SELECT lidano, baDat, list_sort(list(DISTINCT description)) AS procedures
         FROM care_claims JOIN proc_dict ON prestatie = code WHERE description <> '' GROUP BY ALL)
SELECT lidano, baDat AS date, coalesce(hospital, false) AS hospital, {_PHASE} AS phase,
       CAST(coalesce(w.tt, 0) + coalesce(s.tt, 0) AS {_MONEY}) AS totaal,
       CAST(coalesce(w.pp, 0) + coalesce(s.pp, 0) AS {_MONEY}) AS perstus,
       CAST(coalesce(w.tt - w.pp, 0) + coalesce(s.tt - s.pp, 0) AS {_MONEY}) AS ziv,
       coalesce(procedures, []) AS procedures, coalesce(atcs, []) AS atcs, coalesce(drugs, []) AS drugs
FROM w FULL JOIN sold_days s USING (lidano, baDat) LEFT JOIN done USING (lidano, baDat)
"""

DRUG_TREATMENT_PERIODS_SQL = f"""WITH {_DICTS},
d AS (SELECT lidano, atc, {_day('baDat')} AS day, count(*) AS claims, sum(t * g) AS tt
      FROM (SELECT lidano, baDat, farmprod, {_COST} FROM pharmacy_claims) JOIN atc_dict ON farmprod = product
      WHERE atc NOT IN ('', '-') AND {_day('baDat')} IS NOT NULL GROUP BY ALL),
b AS (SELECT *, coalesce(day - lag(day) OVER w > 120, true) AS begins FROM d WINDOW w AS (PARTITION BY lidano, atc ORDER BY day)),
r AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY lidano, atc ORDER BY day) AS run FROM b)
SELECT lidano, atc, strftime(min(day), '%Y%m%d') AS first_day, strftime(max(day), '%Y%m%d') AS last_day, count(*) AS days,
       CAST(sum(claims) AS BIGINT) AS claims, CAST(sum(tt) AS {_MONEY}) AS totaal, {_LINKED}
FROM r GROUP BY lidano, atc, run
"""

PRESCRIBER_DRUG_CLASS_PROFILE_SQL = f"""WITH {_DICTS}
SELECT voorsNr, substr(baDat, 1, 4) AS year, coalesce(atc, 'NA') AS atc, count(*) AS claims, count(DISTINCT lidano) AS members
FROM pharmacy_claims LEFT JOIN atc_dict ON farmprod = product WHERE coalesce(voorsNr, '') <> '' GROUP BY ALL
"""

LATE_COST_FORECAST_SQL = f"""WITH {DELIVERED_CLAIMS},
fields AS (
  SELECT kind, CAST(timezone('UTC', received_at) AS DATE) AS rd, CASE kind WHEN 'care' THEN f[2] ELSE f[5] END AS baDat,
         CASE kind WHEN 'care' THEN f[5] ELSE f[7] END AS bed, CASE kind WHEN 'care' THEN f[11] ELSE f[9] END AS perstus,
         CASE kind WHEN 'care' THEN f[6] ELSE f[8] END AS gev FROM delivered WHERE valid),
m AS (SELECT kind, 12 * year({_day('baDat')}) + month({_day('baDat')}) - 1 AS s, 12 * year(rd) + month(rd) - 1 AS r, t * g AS cost
      FROM (SELECT *, {_COST} FROM fields) WHERE {_day('baDat')} <= rd),
months AS (SELECT DISTINCT kind, s, (SELECT max(r) FROM m) AS last FROM m),
c AS (SELECT kind, s, last - s AS age, d, coalesce((SELECT sum(cost) FROM m WHERE m.kind = x.kind AND m.s = x.s AND m.r - m.s <= d), 0) AS c
      FROM (SELECT *, unnest(range(last - s + 1)) AS d FROM months) x),
f AS (SELECT a.kind, a.d, CASE WHEN sum(a.c) = 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS f
      FROM c a JOIN c b ON a.kind = b.kind AND a.s = b.s AND b.d = a.d + 1 GROUP BY ALL)
SELECT kind, printf('%04d-%02d', s // 12, s % 12 + 1) AS month, CAST(c AS {_MONEY}) AS known,
       CAST(c AS DOUBLE) * coalesce((SELECT product(f) FROM f WHERE f.kind = c.kind AND f.d >= age), 1) AS expected
FROM c WHERE d = age
"""

# The extract for researchers, with the member's real id in place of the new one.
RESEARCH_EXTRACT_BEFORE_RENAMING_SQL = f"""WITH {_DICTS},
claims AS (
  SELECT 'care' AS source, lidano, baDat, prestatie AS code, coalesce(hnummer, '') <> '' AS hospital, {_COST} FROM care_claims
  UNION ALL
  SELECT 'pharmacy', lidano, baDat, coalesce(atc, 'NA'), false, {_COST}
  FROM pharmacy_claims LEFT JOIN atc_dict ON farmprod = product),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(baDat, '[0-9]{{8}}') THEN CAST(try_strptime(baDat, '%Y%m%d') AS DATE) END AS d FROM claims),
codes AS (SELECT source, code, count(DISTINCT lidano) AS members FROM claims GROUP BY ALL)
SELECT source, lidano, CAST(d - min(d) OVER (PARTITION BY lidano) AS INTEGER) AS day,
       CASE WHEN members < 10 THEN 'rare' ELSE code END AS code, hospital, CAST(t * g AS {_MONEY}) AS totaal,
       lidano <> 'L0000000000' AS linked
FROM dated JOIN codes USING (source, code)
"""
