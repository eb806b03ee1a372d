"""DuckDB statements of what the determined jobs return.

Each constant is an independent statement of one job's result, written from
the rules of the data rather than from the Spark code, over the landed tables
registered as views under their names.  The tests run both and compare.
"""

from __future__ import annotations

# White space as Python's str.isspace sees it, as an RE2 character class.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _squeeze(expr: str) -> str:
    return _strip(f"regexp_replace({expr}, '{WS}+', ' ', 'g')")


def _number(expr: str) -> str:
    """Text read as an exact decimal; null unless a plain or exponent number."""
    t = _strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL(38,12)) END)"
    )


def _stake(expr: str) -> str:
    return f"CAST(round(CAST({_number(f'replace({expr}, ' + chr(39) + '%' + chr(39) + ', ' + chr(39) + chr(39) + ')')} AS DECIMAL(30,12)) * 0.01, 8) AS DOUBLE)"


def _amount(expr: str) -> str:
    return f"CAST({_number(f'replace({expr}, ' + chr(39) + ',' + chr(39) + ', ' + chr(39) + chr(39) + ')')} AS DOUBLE)"


# The latest usable payload per symbol.
LATEST_USABLE = """
usable AS (
  SELECT symbol || '.JK' AS symbol, payload_id, fetched_at, body
  FROM profile_payloads
  WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
    AND TRY_CAST(json_extract_string(body, '$.ResultCount') AS DOUBLE) > 0
    AND json_exists(body, '$.Direktur') AND json_exists(body, '$.Komisaris') AND json_exists(body, '$.KomiteAudit')
),
latest AS (
  SELECT symbol, payload_id, fetched_at, body FROM usable
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
)"""


def _elements(key: str, name: str) -> str:
    return f"""
{name}_arr AS (
  SELECT symbol, CASE WHEN json_type(body, '$.{key}') = 'ARRAY' THEN json_extract(body, '$.{key}[*]') ELSE [] END AS arr
  FROM latest
),
{name} AS (
  SELECT symbol, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS e
  FROM {name}_arr, range(1, len(arr) + 1) t(i)
  WHERE json_type(arr[i]) <> 'NULL'
)"""


HOLDERS = LATEST_USABLE + "," + _elements("PemegangSaham", "hel") + f""",
holders AS (
  SELECT symbol, pos,
    {_strip("json_extract_string(e, '$.Nama')")} AS name,
    json_extract_string(e, '$.Kategori') AS raw_type,
    {_amount("json_extract_string(e, '$.Jumlah')")} AS amount,
    {_stake("json_extract_string(e, '$.Persentase')")} AS stake,
    CAST(e AS VARCHAR) AS raw
  FROM hel
),
firsts AS (
  SELECT * FROM holders
  QUALIFY row_number() OVER (PARTITION BY symbol, json_extract_string(raw, '$.Nama'), json_extract_string(raw, '$.Kategori'),
      json_extract_string(raw, '$.Jumlah'), json_extract_string(raw, '$.Persentase'), json_extract_string(raw, '$.Pengendali')
    ORDER BY pos) = 1
),
anchors AS (
  SELECT symbol, pos AS anchor_pos, amount / stake AS total_shares
  FROM holders WHERE amount > 0 AND stake > 0
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY stake DESC, pos) = 1
),
repaired AS (
  SELECT f.symbol, f.pos, f.name,
    CASE WHEN a.total_shares IS NOT NULL AND f.amount = 0 AND f.stake > 0 THEN a.total_shares * f.stake ELSE f.amount END AS amount,
    CASE WHEN a.total_shares IS NOT NULL AND f.stake = 0 AND f.amount > 0 THEN f.amount / a.total_shares ELSE f.stake END AS stake,
    CASE WHEN a.total_shares IS NOT NULL AND f.amount = 0 AND f.stake > 0 THEN 'amount'
         WHEN a.total_shares IS NOT NULL AND f.stake = 0 AND f.amount > 0 THEN 'stake' END AS repaired
  FROM firsts f LEFT JOIN anchors a USING (symbol)
)"""

PAYLOAD_HOLDER_ROWS = "WITH " + HOLDERS + "\nSELECT symbol, pos, name, raw_type, amount, stake FROM holders"

IMPLIED_TOTAL_SHARES = "WITH " + HOLDERS + """
SELECT s.symbol, a.anchor_pos, a.total_shares
FROM (SELECT DISTINCT symbol FROM holders) s LEFT JOIN anchors a USING (symbol)"""

IMPUTE_HOLDINGS = "WITH " + HOLDERS + "\nSELECT symbol, pos, amount, stake, repaired FROM repaired"

MATERIAL_HOLDINGS = "WITH " + HOLDERS + """
SELECT symbol, pos, amount, stake FROM repaired WHERE amount > 0 AND stake > 0.00001"""

REPAIR_METRICS = "WITH " + HOLDERS + """
SELECT count(DISTINCT CASE WHEN repaired = 'amount' THEN symbol END) AS companies_amount,
       count(DISTINCT CASE WHEN repaired = 'stake' THEN symbol END) AS companies_stake,
       count(*) FILTER (WHERE repaired = 'amount') AS rows_amount,
       count(*) FILTER (WHERE repaired = 'stake') AS rows_stake
FROM repaired"""

PUBLIC_FLOAT = "WITH " + HOLDERS + """
SELECT l.symbol,
  coalesce(sum(f.stake) FILTER (WHERE f.name IN ('Masyarakat', 'MASYARAKAT', 'Publik', 'PUBLIK', 'Masyarakat Warkat',
                                               'Masyarakat Non Warkat', 'Masyarakat Lainnya')), 0.0) AS public_stake,
  CAST(count(f.pos) FILTER (WHERE f.name IN ('Masyarakat', 'MASYARAKAT', 'Publik', 'PUBLIK', 'Masyarakat Warkat',
                                             'Masyarakat Non Warkat', 'Masyarakat Lainnya')) AS INTEGER) AS public_holders
FROM latest l LEFT JOIN firsts f USING (symbol)
GROUP BY l.symbol"""

HOLDER_CONCENTRATION = "WITH " + HOLDERS + """,
top AS (
  SELECT symbol, name AS top_holder, stake AS top_stake FROM firsts WHERE stake IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY stake DESC, pos) = 1
),
maj AS (
  SELECT symbol, sum(stake) FILTER (WHERE stake > 0.05) AS major_stake,
         CAST(count(*) FILTER (WHERE stake > 0.05) AS INTEGER) AS majors
  FROM firsts WHERE stake IS NOT NULL GROUP BY symbol
)
SELECT l.symbol, t.top_holder, t.top_stake, m.major_stake, coalesce(m.majors, 0) AS majors
FROM latest l LEFT JOIN top t USING (symbol) LEFT JOIN maj m USING (symbol)"""

# Listing snapshot entries in page then list order.
LISTING = """
listing_arr AS (
  SELECT page, doc_id, json_extract(body, '$.data[*]') AS arr FROM listing_feed
),
entries AS (
  SELECT page, doc_id, i AS pos,
    json_extract_string(arr[i], '$.Code') AS code,
    json_extract_string(arr[i], '$.Name') AS name,
    json_extract_string(arr[i], '$.ListingDate') AS listing_date
  FROM listing_arr, range(1, len(arr) + 1) t(i)
),
feed AS (SELECT DISTINCT code || '.JK' AS symbol FROM entries WHERE code IS NOT NULL)"""

LISTING_FEED_ENTRIES = "WITH " + LISTING + f"""
SELECT code || '.JK' AS symbol, {_strip('name')} AS name,
  TRY_CAST(split_part({_strip('listing_date')}, 'T', 1) AS DATE) AS listing_date
FROM entries WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY page DESC, pos DESC) = 1"""

FEED_SIZE_GUARD = "WITH " + LISTING + """
SELECT count(DISTINCT code) AS n_symbols, count(DISTINCT code) >= 800 AS ok FROM entries"""

STORED = """
stored AS (
  SELECT * FROM company_profiles
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_on DESC NULLS LAST, delisting_date DESC NULLS LAST,
                                                   company_name DESC NULLS LAST) = 1
),
active AS (SELECT symbol FROM stored WHERE delisting_date IS NULL),
ipos AS (SELECT DISTINCT symbol FROM ipo_listings WHERE listing_date <= DATE '2027-01-01')"""

LATEST_STORED_PROFILES = """
SELECT symbol, company_name, updated_on, delisting_date, count(*) OVER (PARTITION BY symbol) AS copies
FROM company_profiles
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_on DESC NULLS LAST, delisting_date DESC NULLS LAST,
                                                 company_name DESC NULLS LAST) = 1"""

ACTIVE_SYMBOLS = "WITH " + STORED + "\nSELECT symbol FROM active"

LISTED_IPOS = """
SELECT symbol, min(listing_date) AS first_listing_date FROM ipo_listings
WHERE listing_date <= DATE '2027-01-01' GROUP BY symbol"""

VANISHED_SYMBOLS = "WITH " + STORED + "," + LISTING + "\nSELECT symbol FROM active EXCEPT SELECT symbol FROM feed"

NEW_SYMBOLS = "WITH " + STORED + "," + LISTING + """
SELECT n.symbol, n.symbol IN (SELECT symbol FROM stored) AS stored
FROM (SELECT symbol FROM feed UNION SELECT symbol FROM ipos EXCEPT SELECT symbol FROM active) n"""

RENAME_EXEMPTION_LIST = "SELECT symbol, min(added_on) AS first_added FROM rename_exemptions GROUP BY symbol"

STORED_BOARDS = "WITH " + STORED + """,
joined AS (
  SELECT symbol,
    list_concat(
      list_transform(coalesce(commissioners, []), lambda x: {'board': 'commissioner', 'e': {'name': x.name, 'position': x.position}, 'missing': x IS NULL}),
      list_transform(coalesce(directors, []), lambda x: {'board': 'director', 'e': {'name': x.name, 'position': x.position}, 'missing': x IS NULL})
    ) AS l
  FROM stored
)
SELECT symbol, CAST(i - 1 AS INTEGER) AS pos, l[i].board AS board, l[i].e.name AS name, l[i].e.position AS position
FROM joined, range(1, len(l) + 1) t(i)
WHERE NOT l[i].missing"""

DELISTING = """
dl_arr AS (
  SELECT doc_id, request_date, json_extract(body, '$.data[*]') AS arr FROM delisting_feed
  WHERE request_date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
),
events AS (
  SELECT doc_id, request_date, i AS pos,
    json_extract_string(arr[i], '$.KodeEmiten') || '.JK' AS symbol,
    TRY_CAST(split_part(json_extract_string(arr[i], '$.TanggalPencatatan'), 'T', 1) AS DATE) AS delisting_date
  FROM dl_arr, range(1, len(arr) + 1) t(i)
),
kept_events AS (SELECT * FROM events WHERE symbol IS NOT NULL AND delisting_date IS NOT NULL),
best_events AS (
  SELECT symbol, delisting_date, request_date, count(*) OVER (PARTITION BY symbol) AS reports FROM kept_events
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY request_date DESC, pos DESC, doc_id DESC) = 1
)"""

DELISTING_EVENTS = "WITH " + DELISTING + "\nSELECT symbol, delisting_date, request_date, reports FROM best_events"

SYNC_DELISTINGS = "WITH " + STORED + "," + DELISTING + """
SELECT s.symbol, coalesce(s.delisting_date, e.delisting_date) AS delisting_date,
  CASE WHEN e.symbol IS NULL THEN 'none' WHEN s.delisting_date IS NULL THEN 'set' ELSE 'kept' END AS outcome
FROM stored s LEFT JOIN best_events e USING (symbol)"""

PAYLOAD_STATUS = """
one AS (
  SELECT payload_id, any_value(symbol) AS symbol, any_value(http_status) AS http_status, any_value(body) AS body
  FROM profile_payloads GROUP BY payload_id
),
parsed AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object FROM one
),
counted AS (
  SELECT *, CASE WHEN is_object THEN TRY_CAST(json_extract_string(CASE WHEN is_object THEN body END, '$.ResultCount') AS DOUBLE)
              END AS result_count
  FROM parsed
)"""

PAYLOAD_PARSE_STATUS = "WITH " + PAYLOAD_STATUS + f"""
SELECT payload_id, symbol || '.JK' AS symbol,
  CASE WHEN http_status <> 200 THEN 'http_error'
       WHEN body IS NULL OR {_strip('body')} = '' THEN 'empty'
       WHEN NOT is_object THEN 'malformed'
       WHEN result_count IS NULL OR result_count <= 0 THEN 'no_result'
       WHEN NOT (json_exists(body, '$.Direktur') AND json_exists(body, '$.Komisaris')
                 AND json_exists(body, '$.KomiteAudit')) THEN 'missing_board'
       ELSE 'ok' END AS status,
  coalesce(CASE WHEN is_object AND json_type(body, '$.Profiles') = 'ARRAY' THEN json_array_length(body, '$.Profiles') > 0 END,
           false) AS has_profile
FROM counted"""

DEAD_LETTER_SYMBOLS = "WITH " + PAYLOAD_STATUS + """
SELECT symbol AS ticker,
  CASE WHEN bool_or(http_status = 200 AND is_object AND result_count = 0) THEN 'None value detected'
       ELSE 'Failed after maximum attempts' END AS reason,
  count(*) AS attempts
FROM counted GROUP BY symbol
HAVING NOT coalesce(bool_or(http_status = 200 AND result_count > 0), false)"""

FILL_PROFILE_DEFAULTS = "WITH " + STORED + """
SELECT symbol, coalesce(yf_currency, -1) AS yf_currency, coalesce(wsj_format, -1) AS wsj_format,
  coalesce(current_source, -1) AS current_source, coalesce(nologo, true) AS nologo, sub_sector_id
FROM stored"""

APPEND_STUBS = "WITH " + STORED + "," + LISTING + """
SELECT symbol, false AS stub, company_name FROM stored
UNION ALL
SELECT symbol, true AS stub, CAST(NULL AS VARCHAR) AS company_name
FROM (SELECT symbol FROM feed UNION SELECT symbol FROM ipos EXCEPT SELECT symbol FROM stored)"""

REFRESH_BATCH_SLICE = "WITH " + STORED + """,
ranked AS (SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS pos, count(*) OVER () AS n FROM active)
SELECT symbol, pos FROM ranked WHERE pos >= 0 AND pos < least(n, n // 4 + 1)"""

LIMIT_SCOPE = "WITH " + LISTING + "\nSELECT symbol FROM feed"

RECONCILE_UNIVERSE = "WITH " + STORED + "," + LISTING + """,
everything AS (SELECT symbol FROM stored UNION SELECT symbol FROM feed UNION SELECT symbol FROM ipos),
classified AS (
  SELECT e.symbol,
    CASE WHEN s.symbol IS NULL THEN 'new'
         WHEN s.delisting_date IS NULL AND f.symbol IS NOT NULL THEN 'kept'
         WHEN s.delisting_date IS NULL THEN 'vanished'
         WHEN f.symbol IS NOT NULL THEN 'relisted'
         ELSE 'delisted' END AS status,
    s.delisting_date AS stored_date
  FROM everything e LEFT JOIN stored s USING (symbol) LEFT JOIN feed f USING (symbol)
)
SELECT symbol, status,
  CASE WHEN status = 'vanished' THEN DATE '2027-01-01' WHEN status = 'delisted' THEN stored_date END AS delisting_date
FROM classified
WHERE (SELECT count(DISTINCT code) FROM entries) >= 800"""

TRACK_ALIASES = "WITH " + STORED + "," + LISTING + f""",
current AS (
  SELECT code || '.JK' AS symbol, {_strip('name')} AS new_name FROM entries WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY page DESC, pos DESC) = 1
)
SELECT s.symbol, c.new_name AS company_name,
  CASE WHEN s.company_name IS NOT NULL AND s.company_name IS DISTINCT FROM c.new_name
       THEN list_append(coalesce(s.alias, []), s.company_name) ELSE coalesce(s.alias, []) END AS alias
FROM stored s JOIN current c USING (symbol)"""

STAGED = """
current_staging AS (
  SELECT * FROM staged_holdings
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY staged_at DESC) = 1
),
staged_arr AS (
  SELECT symbol, CASE WHEN coalesce(CASE WHEN json_valid(shareholders) THEN json_type(shareholders) = 'ARRAY' END, false)
                      THEN json_extract(CASE WHEN json_valid(shareholders) THEN shareholders END, '$[*]') END AS arr
  FROM current_staging
),
staged_rows AS (
  SELECT symbol, CAST(i - 1 AS INTEGER) AS pos,
    json_extract_string(arr[i], '$.name') AS name,
    TRY_CAST(json_extract_string(arr[i], '$.share_amount') AS DOUBLE) AS share_amount,
    TRY_CAST(json_extract_string(arr[i], '$.share_percentage') AS DOUBLE) AS share_percentage,
    json_extract_string(arr[i], '$.type') AS type,
    json_extract_string(arr[i], '$.symbol') AS linked_symbol
  FROM staged_arr, range(1, len(arr) + 1) t(i)
)"""

STAGED_HOLDINGS_DECODED = "WITH " + STAGED + "\nSELECT * FROM staged_rows"

RESCALE_OVERALLOCATED = "WITH " + STAGED + """,
sums AS (SELECT symbol, sum(coalesce(share_percentage, 0)) AS pct, sum(share_amount) AS amt FROM staged_rows GROUP BY symbol)
SELECT r.symbol, r.pos,
  CASE WHEN s.pct > 100.5 THEN 100.0 * r.share_amount / s.amt ELSE r.share_percentage END AS share_percentage,
  s.pct > 100.5 AS rescaled
FROM staged_rows r JOIN sums s USING (symbol)"""

CONSOLIDATE_HOLDERS_S = "WITH " + STAGED + """
SELECT symbol, name, sum(share_amount) AS share_amount, sum(share_percentage) AS share_percentage,
  arg_min(type, pos) FILTER (WHERE type IS NOT NULL) AS type,
  arg_min(linked_symbol, pos) FILTER (WHERE linked_symbol IS NOT NULL) AS linked_symbol
FROM staged_rows WHERE name IS NOT NULL GROUP BY symbol, name"""

SUBSIDIARIES = LATEST_USABLE + "," + _elements("AnakPerusahaan", "sel") + f""",
subs AS (
  SELECT symbol, pos,
    {_squeeze("json_extract_string(e, '$.BidangUsaha')")} AS activity,
    {_strip("json_extract_string(e, '$.JumlahAset')")} AS assets,
    lower({_strip("json_extract_string(e, '$.Satuan')")}) AS unit
  FROM sel
),
terms AS (SELECT source_text, min(translated_text) AS translation FROM activity_glossary
          WHERE translated_text IS NOT NULL GROUP BY source_text)"""

SUBSIDIARY_ASSETS = "WITH " + SUBSIDIARIES + f""",
normalised AS (
  SELECT symbol, pos, unit,
    CASE WHEN contains(assets, '.') AND contains(assets, ',') THEN replace(replace(assets, '.', ''), ',', '.')
         WHEN contains(assets, '.') AND length(split_part(assets, '.', -1)) = 3 THEN replace(assets, '.', '')
         WHEN contains(assets, ',') THEN replace(assets, ',', '.')
         ELSE assets END AS t
  FROM subs
),
parsed AS (SELECT symbol, pos, unit, CAST({_number('t')} AS DOUBLE) AS v FROM normalised)
SELECT symbol, pos,
  coalesce(v, 0.0) * CASE unit WHEN 'full' THEN 1.0 WHEN 'thousands' THEN 1e3 WHEN 'ribuan' THEN 1e3
    WHEN 'millions' THEN 1e6 WHEN 'jutaan' THEN 1e6 WHEN 'billions' THEN 1e9 WHEN 'miliaran' THEN 1e9
    WHEN 'trillions' THEN 1e12 WHEN 'triliunan' THEN 1e12 ELSE 1.0 END AS total_assets,
  v IS NULL AS parse_failed
FROM parsed"""

TRANSLATE_ACTIVITIES = "WITH " + SUBSIDIARIES + """
SELECT s.symbol, s.pos, coalesce(t.translation, s.activity) AS business_activity, t.translation IS NOT NULL AS translated
FROM subs s LEFT JOIN terms t ON t.source_text = s.activity"""

MISSING_GLOSSARY_TERMS = "WITH " + SUBSIDIARIES + """
SELECT activity AS text, count(DISTINCT symbol) AS companies FROM subs
WHERE activity IS NOT NULL AND activity <> '' AND activity NOT IN (SELECT source_text FROM terms)
GROUP BY activity"""

CONTACTS = {"address": "Alamat", "email": "Email", "phone": "Telepon", "fax": "Fax", "NPWP": "NPWP",
            "website": "Website", "register": "BAE"}


def _contact(key: str) -> str:
    v = _strip(f"json_extract_string(body, '$.Profiles[0].{key}')")
    return f"CASE WHEN {v} IN ('-', '0', '', 'None') THEN NULL ELSE {v} END"


UPSERT_PROFILES = "WITH " + STORED + "," + LATEST_USABLE + """,
incoming AS (SELECT symbol, """ + ", ".join(f"{_contact(k)} AS {c}" for c, k in CONTACTS.items()) + """ FROM latest)
SELECT coalesce(i.symbol, s.symbol) AS symbol, """ + ", ".join(f"coalesce(i.{c}, s.{c}) AS {c}" for c in CONTACTS) + """,
  CASE WHEN i.symbol IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE s.updated_on END AS updated_on,
  s.symbol IS NULL AS is_new
FROM stored s FULL JOIN incoming i USING (symbol)"""

def _match_key(expr: str) -> str:
    """Company-name match key (for names whose letters are ASCII)."""
    cleaned = f"regexp_replace(regexp_replace(lower({expr}), '\\b(pt|tbk|persero|cv)\\b', '', 'g'), '[^a-z0-9_\\s]', ' ', 'g')"
    tokens = f"list_filter(regexp_split_to_array({_strip(cleaned)}, '{WS}+'), lambda t: t <> '')"
    return f"coalesce(array_to_string(list_sort({tokens}), ' '), '')"


NAME_INDEX = f"""
name_index AS (
  SELECT {_match_key('company_name')} AS key, max(symbol) AS symbol, count(*) AS companies
  FROM stored WHERE company_name IS NOT NULL
  GROUP BY 1 HAVING {_match_key('company_name')} <> ''
)"""

COMPANY_MATCH_KEYS = "WITH " + STORED + "," + NAME_INDEX + "\nSELECT key, symbol, companies FROM name_index"

LINK_HOLDERS_EXACT = "WITH " + STORED + "," + NAME_INDEX + "," + HOLDERS + f"""
SELECT h.symbol, h.pos, h.name, i.symbol AS linked_symbol
FROM holders h LEFT JOIN name_index i ON i.key = {_match_key('h.name')}"""

LINK_SUBSIDIARIES_EXACT = "WITH " + STORED + "," + NAME_INDEX + "," + LATEST_USABLE + "," + _elements("AnakPerusahaan", "sel") + f""",
named AS (SELECT symbol, pos, {_squeeze("json_extract_string(e, '$.Nama')")} AS name FROM sel)
SELECT n.symbol, n.pos, n.name, i.symbol AS linked_symbol
FROM named n LEFT JOIN name_index i ON i.key = {_match_key('n.name')}"""

EDGES = "WITH " + STORED + "," + NAME_INDEX + "," + HOLDERS + f""",
edges AS (
  SELECT i.symbol AS owner, h.symbol AS owned, sum(h.stake) AS stake, CAST(count(*) AS INTEGER) AS holdings
  FROM holders h JOIN name_index i ON i.key = {_match_key('h.name')}
  GROUP BY 1, 2
)"""

OWNERSHIP_EDGES = EDGES + "\nSELECT owner, owned, stake, holdings FROM edges"

CROSS_HOLDINGS = EDGES + """
SELECT ab.owner AS a, ab.owned AS b, ab.stake AS stake_ab, ba.stake AS stake_ba
FROM edges ab JOIN edges ba ON ab.owner = ba.owned AND ab.owned = ba.owner
WHERE ab.owner < ab.owned"""

INSIDER_OWNERSHIP = "WITH " + HOLDERS + "," + _elements("Direktur", "dir") + "," + _elements("Komisaris", "kom") + f""",
board AS (
  SELECT DISTINCT symbol, lower({_strip("json_extract_string(e, '$.Nama')")}) AS lname FROM dir
  UNION SELECT DISTINCT symbol, lower({_strip("json_extract_string(e, '$.Nama')")}) FROM kom
),
marked AS (
  SELECT f.symbol, f.stake, b.lname IS NOT NULL AS inside
  FROM firsts f LEFT JOIN (SELECT DISTINCT symbol, lname FROM board WHERE lname IS NOT NULL) b
    ON b.symbol = f.symbol AND b.lname = lower(f.name)
)
SELECT l.symbol, coalesce(sum(m.stake) FILTER (WHERE m.inside), 0.0) AS insider_stake,
  CAST(count(*) FILTER (WHERE m.inside) AS INTEGER) AS insiders
FROM latest l LEFT JOIN marked m USING (symbol) GROUP BY l.symbol"""

STREAM_LATEST_PAYLOADS = "WITH " + LATEST_USABLE + """,
counts AS (
  SELECT symbol || '.JK' AS symbol, count(DISTINCT payload_id) AS attempts FROM profile_payloads GROUP BY 1
),
usable_counts AS (SELECT symbol, count(DISTINCT payload_id) AS usable FROM usable GROUP BY symbol)
SELECT l.symbol, l.payload_id, l.fetched_at, u.usable, c.attempts
FROM latest l JOIN usable_counts u USING (symbol) JOIN counts c USING (symbol)"""

STREAM_DELISTING_SYNC = "WITH " + STORED + """,
all_arr AS (SELECT doc_id, request_date, json_extract(body, '$.data[*]') AS arr FROM delisting_feed),
all_events AS (
  SELECT doc_id, request_date, i AS pos,
    json_extract_string(arr[i], '$.KodeEmiten') || '.JK' AS symbol,
    TRY_CAST(split_part(json_extract_string(arr[i], '$.TanggalPencatatan'), 'T', 1) AS DATE) AS event_date
  FROM all_arr, range(1, len(arr) + 1) t(i)
),
winners AS (
  SELECT symbol, event_date FROM all_events WHERE symbol IS NOT NULL AND event_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY request_date DESC, pos DESC, doc_id DESC) = 1
)
SELECT s.symbol, coalesce(s.delisting_date, w.event_date) AS delisting_date
FROM stored s LEFT JOIN winners w USING (symbol)"""

FINISHED = STAGED + """,
staged_full AS (
  SELECT symbol, CAST(i - 1 AS INTEGER) AS pos,
    json_extract_string(arr[i], '$.name') AS name,
    TRY_CAST(json_extract_string(arr[i], '$.share_amount') AS DOUBLE) AS share_amount,
    TRY_CAST(json_extract_string(arr[i], '$.share_percentage') AS DOUBLE) AS share_percentage,
    json_extract_string(arr[i], '$.type') AS type,
    json_extract_string(arr[i], '$.symbol') AS linked_symbol,
    json_type(arr[i]) = 'NULL' AS is_null
  FROM staged_arr, range(1, len(arr) + 1) t(i)
),
kept AS (
  SELECT x.* FROM staged_full x
  WHERE NOT x.is_null AND NOT EXISTS (
    SELECT 1 FROM staged_full y
    WHERE y.symbol = x.symbol AND y.pos < x.pos
      AND (x.name IS NULL OR x.name = y.name) AND (x.share_amount IS NULL OR x.share_amount = y.share_amount)
      AND (x.share_percentage IS NULL OR x.share_percentage = y.share_percentage)
      AND (x.type IS NULL OR x.type = y.type) AND (x.linked_symbol IS NULL OR x.linked_symbol = y.linked_symbol))
)"""

FINISH_STAGED_HOLDINGS = "WITH " + FINISHED + """
SELECT symbol, pos, name, share_amount,
  CAST(round(CAST(CAST(share_percentage AS VARCHAR) AS DECIMAL(30,12)) * 0.01, 5) AS DOUBLE) AS share_percentage,
  type, linked_symbol
FROM kept"""

APPLY_STAGED_HOLDINGS = "WITH " + STORED + "," + FINISHED + """,
cells AS (
  SELECT symbol,
    coalesce(CASE WHEN json_valid(shareholders) THEN json_type(shareholders) = 'ARRAY' END, false) AS h_ok,
    CASE WHEN coalesce(CASE WHEN json_valid(directors) THEN json_type(directors) = 'ARRAY' END, false)
         THEN json_array_length(CASE WHEN json_valid(directors) THEN directors END) END AS n_d,
    CASE WHEN coalesce(CASE WHEN json_valid(commissioners) THEN json_type(commissioners) = 'ARRAY' END, false)
         THEN json_array_length(CASE WHEN json_valid(commissioners) THEN commissioners END) END AS n_c
  FROM current_staging
),
kept_n AS (SELECT symbol, count(*) AS n FROM kept GROUP BY symbol)
SELECT s.symbol,
  CAST(CASE WHEN c.h_ok THEN coalesce(k.n, 0) ELSE len(s.shareholders) END AS INTEGER) AS n_shareholders,
  CAST(coalesce(c.n_d, len(s.directors)) AS INTEGER) AS n_directors,
  CAST(coalesce(c.n_c, len(s.commissioners)) AS INTEGER) AS n_commissioners,
  coalesce(c.h_ok OR c.n_d IS NOT NULL OR c.n_c IS NOT NULL, false) AS updated
FROM stored s LEFT JOIN cells c USING (symbol) LEFT JOIN kept_n k USING (symbol)"""


# Job name -> statement of its result.
# Lists set aside, with cleaned and raw holders side by side.
RECOVER_UNCLEANED_HOLDINGS = f"""
WITH lists AS (
  SELECT symbol, CASE WHEN json_valid(shareholders) THEN shareholders END AS body FROM uncleaned_holdings
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY saved_at DESC, save_id DESC) = 1
),
arrays AS (SELECT symbol, json_extract(body, '$[*]') AS arr FROM lists WHERE json_type(body) = 'ARRAY'),
elements AS (
  SELECT symbol, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS e FROM arrays, range(1, len(arr) + 1) t(i)
  WHERE json_type(arr[i]) <> 'NULL'
),
fields AS (
  SELECT symbol, pos, e->>'$.name' AS name, e->>'$.type' AS type, e->>'$.share_amount' AS share_amount,
    e->>'$.share_percentage' AS share_percentage, e->>'$.symbol' AS linked_symbol,
    e->>'$.share_amount_new' AS amount_text, e->>'$.share_percentage_new' AS stake_text
  FROM elements
),
firsts AS (
  SELECT * FROM fields
  QUALIFY row_number() OVER (PARTITION BY symbol, name, type, share_amount, share_percentage, linked_symbol, amount_text, stake_text ORDER BY pos) = 1
),
raw AS (
  SELECT symbol, pos, {_strip("name")} AS name, {_amount("coalesce(amount_text, '0')")} AS amount, {_stake("coalesce(stake_text, '0')")} AS stake,
    CAST({_number("replace(coalesce(stake_text, '0'), '%', '')")} AS DOUBLE) AS percent
  FROM firsts WHERE share_amount IS NULL
),
anchors AS (
  SELECT symbol, amount / (percent / 100) AS total FROM raw WHERE amount > 0 AND percent > 0
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY percent DESC, pos) = 1
),
repaired AS (
  SELECT symbol, pos, name,
    CASE WHEN total IS NOT NULL AND amount = 0 AND stake > 0 THEN total * stake ELSE amount END AS share_amount,
    CASE WHEN total IS NOT NULL AND stake = 0 AND amount > 0 THEN amount / total ELSE stake END AS share_percentage
  FROM raw LEFT JOIN anchors USING (symbol)
)
SELECT symbol, pos, name, CAST(share_amount AS DOUBLE) AS share_amount, CAST(share_percentage AS DOUBLE) AS share_percentage,
  linked_symbol, true AS cleaned
FROM firsts WHERE share_amount IS NOT NULL
UNION ALL
SELECT symbol, pos, name, share_amount, share_percentage, NULL, false FROM repaired
WHERE share_amount > 0 AND share_percentage > 0.00001 AND name NOT IN ('', '-', '0', 'None')"""

BY_JOB = {
    "recover_uncleaned_holdings": RECOVER_UNCLEANED_HOLDINGS,
    "payload_holder_rows": PAYLOAD_HOLDER_ROWS,
    "implied_total_shares": IMPLIED_TOTAL_SHARES,
    "impute_holdings": IMPUTE_HOLDINGS,
    "material_holdings": MATERIAL_HOLDINGS,
    "repair_metrics": REPAIR_METRICS,
    "public_float": PUBLIC_FLOAT,
    "holder_concentration": HOLDER_CONCENTRATION,
    "listing_feed_entries": LISTING_FEED_ENTRIES,
    "feed_size_guard": FEED_SIZE_GUARD,
    "latest_stored_profiles": LATEST_STORED_PROFILES,
    "active_symbols": ACTIVE_SYMBOLS,
    "listed_ipos": LISTED_IPOS,
    "vanished_symbols": VANISHED_SYMBOLS,
    "new_symbols": NEW_SYMBOLS,
    "rename_exemption_list": RENAME_EXEMPTION_LIST,
    "stored_boards": STORED_BOARDS,
    "delisting_events": DELISTING_EVENTS,
    "sync_delistings": SYNC_DELISTINGS,
    "payload_parse_status": PAYLOAD_PARSE_STATUS,
    "dead_letter_symbols": DEAD_LETTER_SYMBOLS,
    "fill_profile_defaults": FILL_PROFILE_DEFAULTS,
    "append_stubs": APPEND_STUBS,
    "refresh_batch_slice": REFRESH_BATCH_SLICE,
    "limit_scope": LIMIT_SCOPE,
    "reconcile_universe": RECONCILE_UNIVERSE,
    "track_aliases": TRACK_ALIASES,
    "staged_holdings_decoded": STAGED_HOLDINGS_DECODED,
    "rescale_overallocated": RESCALE_OVERALLOCATED,
    "consolidate_holders_s": CONSOLIDATE_HOLDERS_S,
    "subsidiary_assets": SUBSIDIARY_ASSETS,
    "translate_activities": TRANSLATE_ACTIVITIES,
    "missing_glossary_terms": MISSING_GLOSSARY_TERMS,
    "upsert_profiles": UPSERT_PROFILES,
    "company_match_keys": COMPANY_MATCH_KEYS,
    "link_holders_exact": LINK_HOLDERS_EXACT,
    "link_subsidiaries_exact": LINK_SUBSIDIARIES_EXACT,
    "ownership_edges": OWNERSHIP_EDGES,
    "cross_holdings": CROSS_HOLDINGS,
    "insider_ownership": INSIDER_OWNERSHIP,
    "stream_latest_payloads": STREAM_LATEST_PAYLOADS,
    "stream_delisting_sync": STREAM_DELISTING_SYNC,
    "finish_staged_holdings": FINISH_STAGED_HOLDINGS,
    "apply_staged_holdings": APPLY_STAGED_HOLDINGS,
}
