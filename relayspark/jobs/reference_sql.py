"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant computes one job's result over the input tables, registered as
views under their own names (``change_queue``, ``member_rows``, ...).  The
SQL is written independently of the Spark code, row by row and window by
window, so comparing the two on small tables checks the Spark plans.  Jobs
whose result is random (encryption) or open (free message text) have none.

The statement grammar is repeated here in RE2 syntax: RE2 has neither
possessive quantifiers nor look-behind, so the update form spells out that
``WHERE`` follows either a quoted literal or white space.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Grammar pieces (RE2).
_NUM = r"-?\d+(?:\.\d+)?"
_QUOTED = r"'(?:[^']|'')*'"
_LIT = rf"(?:{_NUM}|NULL\b|{_QUOTED})"
_TARGET = r"(?:\s+(\w+)|\s*)\s*\.\s*(\w+)"
_ASSIGN = rf"\w+\s*=\s*{_LIT}"
_INSERT = (rf"(?i)^\s*INSERT\s+INTO{_TARGET}\s*\(\s*(\w+(?:\s*,\s*\w+)*)\s*\)"
           rf"\s*VALUES\s*\(\s*({_LIT}(?:\s*,\s*{_LIT})*)\s*\)\s*$")
_UPDATE = (rf"(?i)^\s*UPDATE{_TARGET}\s+SET\s+((?:{_ASSIGN}\s*,\s*)*"
           rf"(?:\w+\s*=\s*{_QUOTED}\s*|\w+\s*=\s*(?:{_NUM}|NULL\b)\s+))"
           rf"WHERE\s+id\s*=\s*({_LIT})\s*$")
_DELETE = rf"(?i)^\s*DELETE\s+FROM{_TARGET}\s+WHERE\s+id\s*=\s*({_LIT})\s*$"
_LIT_SCAN = rf"(?i)({_LIT})"
_ASSIGN_SCAN = rf"(?i)(\w+)\s*=\s*({_LIT})"


def _s(text: str) -> str:
    """``text`` as an SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


_INSERT_Q, _UPDATE_Q, _DELETE_Q = _s(_INSERT), _s(_UPDATE), _s(_DELETE)
_LIT_SCAN_Q, _ASSIGN_SCAN_Q = _s(_LIT_SCAN), _s(_ASSIGN_SCAN)

# Columns of the member table a change may assign.
_VALUE_COLUMNS = ["name", "grade", "balance", "points", "phone", "email", "note"]
_ORDER = "tran_date, tran_time, origin, seq"
_KEY = "destination, db_name, row_key"

# Distinct changes: equal seq once, a missing origin taken from the source.
_CHANGES = """
changes AS (
    SELECT seq, coalesce(origin, source) AS origin, tran_date, tran_time, source, destination,
           db_name, row_key, op, statement, target_range, created_at, trigger_name, error
    FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS _n FROM change_queue)
    WHERE _n = 1
)"""

_RENDER = r"""
tokenized AS (
    SELECT *, regexp_extract_all(statement, '\{\{|\}\}|\{0\}|[^{}]+') AS _toks FROM changes
),
rendered AS (
    SELECT * EXCLUDE (_toks),
           array_to_string(_toks, '') = statement AS render_valid,
           CASE WHEN array_to_string(_toks, '') = statement THEN
               array_to_string(list_transform(_toks, lambda t: CASE t WHEN '{{' THEN '{' WHEN '}}' THEN '}'
                   WHEN '{0}' THEN coalesce(db_name, '') ELSE t END), '')
           END AS rendered
    FROM tokenized
)"""


def _literal_text(v: str) -> str:
    return (f"CASE WHEN starts_with({v}, '''') THEN replace({v}[2:length({v}) - 1], '''''', '''') "
            f"WHEN upper({v}) = 'NULL' THEN NULL ELSE {v} END")


def _parse(source: str, text: str, name: str) -> str:
    """CTEs ``{name}_k`` .. ``{name}`` parsing column ``text`` of ``source``."""
    return f"""
{name}_k AS (
    SELECT *, CASE
        WHEN regexp_matches({text}, {_INSERT_Q}) THEN 'I'
        WHEN regexp_matches({text}, {_UPDATE_Q}) THEN 'U'
        WHEN regexp_matches({text}, {_DELETE_Q}) THEN 'D' END AS _kind
    FROM {source}
),
{name}_l AS (
    SELECT *,
        lower(CASE _kind WHEN 'I' THEN regexp_extract({text}, {_INSERT_Q}, 2)
                         WHEN 'U' THEN regexp_extract({text}, {_UPDATE_Q}, 2)
                         WHEN 'D' THEN regexp_extract({text}, {_DELETE_Q}, 2) END) AS _table,
        CASE _kind WHEN 'I' THEN list_transform(string_split_regex(regexp_extract({text}, {_INSERT_Q}, 3), '\\s*,\\s*'), lambda c: lower(c))
                   WHEN 'U' THEN list_transform(regexp_extract_all(regexp_extract({text}, {_UPDATE_Q}, 3), {_ASSIGN_SCAN_Q}, 1), lambda c: lower(c))
                   WHEN 'D' THEN []::VARCHAR[] END AS _names,
        CASE _kind WHEN 'I' THEN regexp_extract_all(regexp_extract({text}, {_INSERT_Q}, 4), {_LIT_SCAN_Q}, 1)
                   WHEN 'U' THEN regexp_extract_all(regexp_extract({text}, {_UPDATE_Q}, 3), {_ASSIGN_SCAN_Q}, 2)
                   WHEN 'D' THEN []::VARCHAR[] END AS _values,
        CASE _kind WHEN 'U' THEN regexp_extract({text}, {_UPDATE_Q}, 4)
                   WHEN 'D' THEN regexp_extract({text}, {_DELETE_Q}, 3) END AS _ukey
    FROM {name}_k
),
{name}_p AS (
    SELECT *,
        CASE WHEN _kind = 'I' THEN list_filter(list_zip(_names, _values), lambda p: p[1] <> 'id')
             ELSE list_zip(_names, _values) END AS _pairs,
        CASE WHEN _kind = 'I' THEN _values[list_position(_names, 'id')] ELSE _ukey END AS _key
    FROM {name}_l
),
{name} AS (
    SELECT * EXCLUDE (_kind, _table, _names, _values, _ukey, _pairs, _key, _ok),
        _ok AS p_valid,
        CASE WHEN _ok THEN _table END AS p_table,
        CASE WHEN _ok THEN _kind END AS p_op,
        CASE WHEN _ok THEN {_literal_text('_key')} END AS p_key,
        CASE WHEN _ok THEN list_transform(_pairs, lambda p: p[1]) END AS p_columns,
        CASE WHEN _ok THEN list_transform(_pairs, lambda p: p[2]) END AS p_literals
    FROM (
        SELECT *, coalesce(
            _kind IS NOT NULL
            AND (_kind <> 'I' OR (len(_names) = len(_values)
                                  AND len(list_filter(_names, lambda c: c = 'id')) = 1))
            AND len(list_distinct(list_transform(_pairs, lambda p: p[1]))) = len(_pairs)
            AND (_kind <> 'I' OR upper(_key) <> 'NULL'), false) AS _ok
        FROM {name}_p
    )
)"""


def _literal_fits() -> str:
    """Row check of one (column, literal) pair ``p``."""
    return (
        "CASE WHEN p[1] = 'balance' THEN upper(p[2]) = 'NULL' OR (NOT starts_with(p[2], '''') "
        "AND TRY_CAST(p[2] AS DECIMAL(12,2)) IS NOT NULL) "
        "WHEN p[1] = 'points' THEN upper(p[2]) = 'NULL' OR (regexp_full_match(p[2], '-?\\d+') "
        "AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL) "
        f"ELSE p[1] IN ({', '.join(repr(c) for c in _VALUE_COLUMNS)}) END"
    )


def _classify(source: str, rewrite: str, name: str = "classified") -> str:
    """CTEs rendering, rewriting, parsing and labelling the rows of ``source``.

    ``rewrite`` is an SQL expression over ``rendered`` (the text the target
    database receives).  The result CTE ``name`` has the change columns plus
    ``row_ok``, ``p_op``, ``p_columns``, ``p_literals`` and ``outcome``.
    """
    return f"""
{name}_t AS (
    SELECT *, regexp_extract_all(statement, '\\{{\\{{|\\}}\\}}|\\{{0\\}}|[^{{}}]+') AS _toks FROM {source}
),
{name}_r AS (
    SELECT * EXCLUDE (_toks),
           array_to_string(_toks, '') = statement AS render_valid,
           CASE WHEN array_to_string(_toks, '') = statement THEN
               array_to_string(list_transform(_toks, lambda t: CASE t WHEN '{{{{' THEN '{{' WHEN '}}}}' THEN '}}'
                   WHEN '{{0}}' THEN coalesce(db_name, '') ELSE t END), '')
           END AS rendered
    FROM {name}_t
),
{name}_w AS (SELECT *, {rewrite} AS _text FROM {name}_r),
{_parse(f"{name}_w", "_text", f"{name}_x")},
{name}_c AS (
    SELECT * EXCLUDE (row_key),
        coalesce(p_key, row_key) AS row_key,
        coalesce(render_valid AND p_valid AND p_table = 'member' AND db_name IS NOT NULL
                 AND len(list_filter(list_zip(p_columns, p_literals), lambda p: NOT ({_literal_fits()}))) = 0,
                 false) AS row_ok
    FROM {name}_x
),
{name}_s AS (
    SELECT *, last_value(CASE WHEN row_ok AND p_op = 'I' THEN true WHEN row_ok AND p_op = 'D' AND p_key IS NOT NULL THEN false END
                         IGNORE NULLS) OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _before
    FROM {name}_c
),
{name} AS (
    SELECT s.* EXCLUDE (_before),
        CASE WHEN NOT row_ok THEN 'error'
             WHEN p_key IS NULL THEN 'not_found'
             WHEN p_op = 'I' THEN CASE WHEN coalesce(_before, m.row_key IS NOT NULL) THEN 'error' ELSE 'applied' END
             ELSE CASE WHEN coalesce(_before, m.row_key IS NOT NULL) THEN 'applied' ELSE 'not_found' END
        END AS outcome
    FROM {name}_s s
    LEFT JOIN (SELECT DISTINCT destination, db_name, row_key FROM member_rows) m
      USING (destination, db_name, row_key)
)"""


def _pending(roles: str | None) -> str:
    """Pending changes, optionally only at active nodes of the given roles, with the node role."""
    if roles is None:
        return """
pending AS (
    SELECT c.*, n.role FROM changes c LEFT JOIN sync_nodes n ON n.code = c.destination
    WHERE c.target_range = '1' AND c.error IS NULL
)"""
    return f"""
pending AS (
    SELECT c.*, n.role FROM changes c JOIN sync_nodes n ON n.code = c.destination
    WHERE c.target_range = '1' AND c.error IS NULL AND n.active = '1' AND n.role IN ({roles})
)"""


_INBOUND_REWRITE = "CASE WHEN role = 'S' THEN rendered ELSE replace(rendered, '''''', '''') END"
_WEB_REWRITE = "replace(rendered, '\\', '')"

_INBOUND = "WITH " + _CHANGES + "," + _pending("'S', 'C'") + "," + _classify("pending", _INBOUND_REWRITE)
_WEB = "WITH " + _CHANGES + "," + _pending("'R'") + "," + _classify("pending", _WEB_REWRITE)
_ANY = "WITH " + _CHANGES + "," + _pending(None) + "," + _classify("pending", "rendered")


def _applied(classified: str, base: str) -> str:
    """Member rows of ``base`` after the applied changes of ``classified``."""
    picks = []
    for c in _VALUE_COLUMNS:
        assigns = f"(p_op = 'I' OR list_contains(p_columns, '{c}'))"
        value = f"p_literals[list_position(p_columns, '{c}')]"
        picks.append(
            f"last_value(CASE WHEN {assigns} THEN struct_pack(v := {_literal_text(value)}) END IGNORE NULLS) "
            f"OVER w AS _set_{c}")
    cols = []
    for c in _VALUE_COLUMNS:
        typ = {"balance": "DECIMAL(12,2)", "points": "BIGINT"}.get(c, "VARCHAR")
        cols.append(f"CASE WHEN f._set_{c} IS NOT NULL THEN CAST(f._set_{c}.v AS {typ}) ELSE m.{c} END AS {c}")
    return f"""
folded_rows AS (
    SELECT {_KEY}, {', '.join(picks)},
        last_value(p_op) OVER w AS _last_op,
        last_value(coalesce(TRY_CAST(tran_date || ' ' || tran_time AS TIMESTAMP), TRY_CAST(created_at AS TIMESTAMP)))
            OVER w AS _last_ts
    FROM {classified} WHERE outcome = 'applied'
    WINDOW w AS (PARTITION BY {_KEY} ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
folded AS (SELECT DISTINCT ON ({_KEY}) * FROM folded_rows),
base AS (SELECT DISTINCT ON ({_KEY}) * FROM {base}),
merged AS (
    SELECT coalesce(m.destination, f.destination) AS destination, coalesce(m.db_name, f.db_name) AS db_name,
        coalesce(m.row_key, f.row_key) AS row_key, {', '.join(cols)},
        CASE WHEN f._last_op IS NOT NULL THEN coalesce(f._last_ts, m.updated_at) ELSE m.updated_at END AS updated_at,
        f._last_op
    FROM base m FULL OUTER JOIN folded f ON m.destination = f.destination AND m.db_name = f.db_name
        AND m.row_key = f.row_key
)"""


_MEMBER_COLUMNS = ("destination, db_name, row_key, name, grade, balance, points, phone, email, note, "
                   "updated_at")
_QUEUE_COLUMNS = ("seq, origin, tran_date, tran_time, source, destination, db_name, row_key, op, statement, "
                  "target_range, created_at, trigger_name, error")

# ---------------------------------------------------------------------------
# Catalogue refresh.

_TRIM = r"regexp_replace({0}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"
_RTRIM = "rtrim({0}, ' ')"

ELIGIBLE_ROWS = """
SELECT 'product' AS kind, code, coalesce(type = '3' AND status = '1', false) AS eligible FROM catalog_product
UNION ALL
SELECT 'promotion', code, coalesce(status = '1', false) FROM catalog_promotion
"""

NORMALIZE_KEYS = f"""
SELECT 'catalog_product' AS source, code AS raw, {_TRIM.format('code')} AS key FROM catalog_product
UNION ALL SELECT 'catalog_promotion', code, {_TRIM.format('code')} FROM catalog_promotion
UNION ALL SELECT 'inventory_item', item_no, {_RTRIM.format('item_no')} FROM inventory_item
UNION ALL SELECT 'warehouse_stock', item_no, {_RTRIM.format('item_no')} FROM warehouse_stock
UNION ALL SELECT 'sync_nodes', hostname, upper(hostname) FROM sync_nodes
"""

DEFAULT_NUMERICS = """
SELECT 'inventory_item' AS source, item_no, NULL::BIGINT AS warehouse,
       coalesce(price, 0)::DECIMAL(12,2) AS value FROM inventory_item
UNION ALL
SELECT 'warehouse_stock', item_no, warehouse, coalesce(on_hand, 0)::DECIMAL(12,2) FROM warehouse_stock
"""

_FIRST_STOCK = f"""
first_stock AS (
    SELECT item_key, warehouse, on_hand FROM (
        SELECT {_RTRIM.format('item_no')} AS item_key, warehouse, on_hand,
               row_number() OVER (PARTITION BY {_RTRIM.format('item_no')}
                                  ORDER BY warehouse, on_hand DESC NULLS LAST) AS _n
        FROM warehouse_stock WHERE item_no IS NOT NULL AND {_RTRIM.format('item_no')} <> '')
    WHERE _n = 1
)"""

FIRST_STOCK_ROW = f"WITH {_FIRST_STOCK} SELECT * FROM first_stock"

_ITEM = f"""
item AS (
    SELECT {_RTRIM.format('i.item_no')} AS item_key, coalesce(i.price, 0)::DECIMAL(12,2) AS price,
           coalesce(s.on_hand, 0)::DECIMAL(12,2) AS on_hand, s.item_key IS NOT NULL AS has_stock
    FROM inventory_item i LEFT JOIN first_stock s ON s.item_key = {_RTRIM.format('i.item_no')}
)"""

ITEM_PRICE_STOCK = f"WITH {_FIRST_STOCK}, {_ITEM} SELECT * FROM item"

_PRODUCTS = f"""
products AS (
    SELECT p.*, {_TRIM.format('p.code')} AS _key,
           coalesce(p.type = '3' AND p.status = '1', false) AS eligible,
           coalesce(p.type = '3' AND p.status = '1', false) AND i.item_key IS NOT NULL AS matched,
           i.price AS new_price, i.on_hand AS new_on_hand
    FROM catalog_product p LEFT JOIN item i ON i.item_key = {_TRIM.format('p.code')}
)"""

_PROMOTIONS = f"""
promotions AS (
    SELECT p.*, {_TRIM.format('p.code')} AS _key,
           coalesce(p.status = '1' AND {_TRIM.format('p.code')} <> '', false) AS eligible,
           coalesce(p.status = '1' AND {_TRIM.format('p.code')} <> '', false) AND s.item_key IS NOT NULL AS matched,
           coalesce(s.on_hand, 0)::DECIMAL(12,2) AS new_on_hand
    FROM catalog_promotion p LEFT JOIN first_stock s ON s.item_key = {_TRIM.format('p.code')}
)"""

_CATALOG = f"WITH {_FIRST_STOCK}, {_ITEM}, {_PRODUCTS}, {_PROMOTIONS}"

UNMATCHED_PRODUCTS = _CATALOG + """
SELECT _key AS code, count(*) AS count FROM products WHERE eligible AND NOT matched GROUP BY _key
"""

UNMATCHED_PROMOTIONS = _CATALOG + """
SELECT _key AS code, count(*) AS count FROM promotions WHERE eligible AND NOT matched GROUP BY _key
"""

_STAMP = """
    CASE WHEN matched THEN '2024-02-01' ELSE stock_date END AS stock_date,
    CASE WHEN matched THEN 'refresh' ELSE updated_by END AS updated_by,
    CASE WHEN matched THEN '2024-02-01' ELSE updated_date END AS updated_date,
    CASE WHEN matched THEN '08:00:00' ELSE updated_time END AS updated_time"""

STAMP_AUDIT = _CATALOG + f"SELECT code, matched, {_STAMP} FROM products"

REFRESH_PRODUCTS = _CATALOG + f"""
SELECT code, type, status,
    CASE WHEN matched THEN new_price ELSE sale_price END AS sale_price,
    CASE WHEN matched THEN new_on_hand ELSE on_hand END AS on_hand, {_STAMP}
FROM products
"""

REFRESH_PROMOTIONS = _CATALOG + f"""
SELECT code, status, CASE WHEN matched THEN new_on_hand ELSE on_hand END AS on_hand, {_STAMP}
FROM promotions
"""

REFRESH_SUMMARY = _CATALOG + """
SELECT 'products' AS job, count(*) FILTER (WHERE eligible) AS retrieved, count(*) FILTER (WHERE matched) AS updated,
       count(*) FILTER (WHERE eligible AND NOT matched) AS skipped FROM products
UNION ALL
SELECT 'promotions', count(*) FILTER (WHERE eligible), count(*) FILTER (WHERE matched),
       count(*) FILTER (WHERE eligible AND NOT matched) FROM promotions
"""

PRODUCT_REFRESH_CHANGES = _CATALOG + """
SELECT DISTINCT code, sale_price AS old_price, new_price, on_hand AS old_on_hand, new_on_hand
FROM products
WHERE matched AND (sale_price IS DISTINCT FROM new_price OR on_hand IS DISTINCT FROM new_on_hand)
"""

# ---------------------------------------------------------------------------
# Queue scans, reports and statement text.

ORDER_CHANGES = f"""WITH {_CHANGES}
SELECT origin, seq, destination,
       row_number() OVER (PARTITION BY destination ORDER BY {_ORDER}) AS position
FROM changes
"""

PENDING_CHANGES = f"""WITH {_CHANGES}
SELECT origin, seq, destination FROM changes
WHERE target_range = '1' AND error IS NULL
  AND destination IN (SELECT code FROM sync_nodes WHERE active = '1')
"""

OUTBOUND_CHANGES = f"""WITH {_CHANGES}
SELECT origin, seq, tran_date, tran_time, source, destination, db_name, row_key, op, statement,
       target_range, created_at, trigger_name
FROM changes WHERE destination IN (SELECT code FROM sync_nodes WHERE active = '1' AND role = 'C')
"""

QUEUE_BACKLOG = f"""WITH {_CHANGES}
SELECT destination, count(*) AS total,
       count(*) FILTER (WHERE target_range = '1' AND error IS NULL) AS pending,
       count(*) FILTER (WHERE error IS NOT NULL) AS parked,
       count(*) - count(*) FILTER (WHERE target_range = '1' AND error IS NULL)
                - count(*) FILTER (WHERE error IS NOT NULL) AS other
FROM changes GROUP BY destination
"""

_IN_WINDOW = ("coalesce(tran_date BETWEEN '2024-01-15' AND '2024-03-15' "
              "AND tran_time BETWEEN '07:00:00' AND '19:00:00', false)")

SERVICE_WINDOW = f"WITH {_CHANGES} SELECT origin, seq, {_IN_WINDOW} AS in_window FROM changes"

RUNNABLE_CHANGES = f"""WITH {_CHANGES}
SELECT destination, count(*) AS pending, count(*) FILTER (WHERE {_IN_WINDOW}) AS in_window,
       count(*) - count(*) FILTER (WHERE {_IN_WINDOW}) AS waiting
FROM changes
WHERE target_range = '1' AND error IS NULL
  AND destination IN (SELECT code FROM sync_nodes WHERE active = '1')
GROUP BY destination
"""

REDELIVERED_COPIES = """
SELECT seq, any_value(destination) AS destination, count(*) AS copies
FROM change_queue GROUP BY seq HAVING count(*) > 1
"""

PARKED_REPORT = f"""WITH {_CHANGES}
SELECT destination, error, count(*) AS count, min(tran_date || ' ' || tran_time) AS first_at,
       max(tran_date || ' ' || tran_time) AS last_at
FROM changes WHERE error IS NOT NULL GROUP BY destination, error
"""

_REASON = """
checked AS (
    SELECT *, CASE
        WHEN NOT coalesce(regexp_full_match(tran_date, '\\d{4}-\\d{2}-\\d{2}')
                          AND TRY_STRPTIME(tran_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
        WHEN NOT coalesce(regexp_full_match(tran_time, '([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d'), false) THEN 'bad_time'
        WHEN destination IS NULL OR destination = '' THEN 'no_destination'
        WHEN row_key IS NULL OR row_key = '' THEN 'no_row_key' END AS reason
    FROM changes
)"""

QUARANTINED_CHANGES = f"WITH {_CHANGES}, {_REASON} SELECT seq, origin, reason FROM checked WHERE reason IS NOT NULL"

READ_CHANGE_QUEUE = f"WITH {_CHANGES}, {_REASON} SELECT {_QUEUE_COLUMNS} FROM checked WHERE reason IS NULL"

RENDER_STATEMENTS = f"WITH {_CHANGES}, {_RENDER} SELECT origin, seq, render_valid AS valid, rendered FROM rendered"

UNESCAPE_QUOTES = f"""WITH {_CHANGES}, {_RENDER}
SELECT origin, seq, destination,
       CASE WHEN n.role = 'S' THEN rendered ELSE replace(rendered, '''''', '''') END AS statement
FROM rendered r LEFT JOIN sync_nodes n ON n.code = r.destination
WHERE render_valid
"""

SANITIZE_STATEMENTS = f"""WITH {_CHANGES}, {_RENDER}
SELECT origin, seq, replace(rendered, '\\', '') AS statement FROM rendered WHERE render_valid
"""

EXPORT_STATEMENTS = f"""WITH {_CHANGES}, {_RENDER}
SELECT destination, row_number() OVER (PARTITION BY destination ORDER BY {_ORDER}) AS position,
       origin, seq, replace(rendered, '\\', '') AS statement
FROM rendered WHERE render_valid AND target_range = '1' AND error IS NULL
"""

EXTRACT_CHANGES = f"""WITH {_CHANGES}, {_RENDER}, {_parse("rendered", "coalesce(rendered, '')", "parsed")}
SELECT origin, seq, render_valid AND p_valid AS valid,
       CASE WHEN render_valid AND p_valid THEN p_table END AS "table",
       CASE WHEN render_valid AND p_valid THEN p_op END AS op,
       CASE WHEN render_valid AND p_valid THEN p_key END AS row_key,
       CASE WHEN render_valid AND p_valid THEN
           map_from_entries(list_transform(list_zip(p_columns, p_literals),
                                           lambda p: {{'k': p[1], 'v': {_literal_text('p[2]')}}}))
       END AS assignments
FROM parsed
"""

# ---------------------------------------------------------------------------
# Replay: classification, passes and the member table they write.

CLASSIFY_CHANGES = _ANY + """
SELECT origin, seq, destination, db_name, row_key, outcome FROM classified
"""

SYNC_IN_PASS = _INBOUND + """
SELECT origin, seq, destination, row_key, outcome FROM classified
"""

PUBLISH_PASS = _WEB + """
SELECT origin, seq, destination, row_key, outcome FROM classified
"""

NODE_OUTCOME_COUNTS = (
    "WITH " + _CHANGES + ","
    + _pending("'S', 'C'").replace("pending AS", "pending_in AS") + ","
    + _pending("'R'").replace("pending AS", "pending_web AS") + ","
    + _classify("pending_in", _INBOUND_REWRITE, "inbound") + ","
    + _classify("pending_web", _WEB_REWRITE, "web") + """
SELECT destination, outcome, count(*) AS count FROM (
    SELECT destination, outcome FROM inbound UNION ALL SELECT destination, outcome FROM web)
GROUP BY destination, outcome
""")

APPLY_CHANGES = _ANY + "," + _applied("classified", "member_rows") + f"""
SELECT {_MEMBER_COLUMNS} FROM merged WHERE _last_op IS NULL OR _last_op <> 'D'
"""

UPSERT_MEMBER_TABLE = APPLY_CHANGES

SYNC_IN_MEMBER_COPIES = _INBOUND + "," + _applied("classified", "member_rows") + f"""
SELECT {_MEMBER_COLUMNS} FROM merged WHERE _last_op IS NULL OR _last_op <> 'D'
"""

PUBLISH_MEMBER_COPY = _WEB + "," + _applied("classified", "member_rows") + f"""
SELECT {_MEMBER_COLUMNS} FROM merged
WHERE (_last_op IS NULL OR _last_op <> 'D')
  AND destination IN (SELECT code FROM sync_nodes WHERE active = '1' AND role = 'R')
"""

ARCHIVE_NOT_FOUND = _INBOUND + """
SELECT origin, seq, tran_date, tran_time, source, destination, db_name, row_key, op, statement,
       target_range, created_at, trigger_name, error
FROM changes c WHERE EXISTS (SELECT 1 FROM classified k WHERE k.origin = c.origin AND k.seq = c.seq
                                            AND k.outcome = 'not_found')
"""

ACKNOWLEDGE_SETTLED = _INBOUND + f"""
SELECT {_QUEUE_COLUMNS} FROM changes
WHERE NOT EXISTS (SELECT 1 FROM classified k WHERE k.origin = changes.origin AND k.seq = changes.seq
                                   AND k.outcome IN ('applied', 'not_found'))
"""

STREAM_PUBLISH = PUBLISH_PASS

ARRIVAL_BATCHED_SYNC_IN = SYNC_IN_PASS.replace(
    f"ORDER BY {_ORDER}", f"ORDER BY substr(created_at, 1, 10), {_ORDER}"
).replace("SELECT origin, seq, destination, row_key, outcome FROM classified",
          "SELECT origin, seq, substr(created_at, 1, 10) AS batch_date, outcome FROM classified")
STREAM_SYNC_IN = SYNC_IN_PASS.replace(f"ORDER BY {_ORDER}", f"ORDER BY substr(created_at, 1, 10), {_ORDER}")

# ---------------------------------------------------------------------------
# Network: identities, routes and forwarding.

VERIFY_NODES = """
WITH act AS (SELECT * FROM sync_nodes WHERE active = '1'),
joined AS (
    SELECT c.*, l.code AS l_code, l.hostname AS l_host,
        CASE c.profile
            WHEN 'controller' THEN EXISTS (SELECT 1 FROM act u WHERE u.code = c.upstream_code AND u.role = 'S'
                                            AND u.hostname = c.upstream_hostname)
            WHEN 'publisher' THEN c.upstream_code IS NULL
                OR EXISTS (SELECT 1 FROM act u WHERE u.code = c.upstream_code AND u.role = 'R'
                           AND upper(u.hostname) = upper(c.upstream_hostname))
            ELSE true END AS up_ok
    FROM node_claims c LEFT JOIN act l
      ON l.code = c.code AND (c.profile NOT IN ('controller', 'inbound') OR l.role = c.role)
)
SELECT claim_id, profile, code, CASE
    WHEN l_code IS NULL THEN 'unknown_node'
    WHEN l_host IS NULL THEN 'no_hostname'
    WHEN NOT coalesce(CASE WHEN profile = 'controller' THEN l_host = upper(hostname) ELSE l_host = hostname END,
                      false) THEN 'hostname_mismatch'
    WHEN NOT up_ok THEN 'no_upstream'
    ELSE 'verified' END AS status
FROM joined
"""

_ROUTES = """
act AS (SELECT * FROM sync_nodes WHERE active = '1'),
senders AS (
    SELECT c.code AS sender, c.role, c.upstream_hostname FROM node_claims c
    JOIN act n ON n.code = c.code AND n.role = c.role WHERE c.profile = 'controller'
),
routes AS (
    SELECT DISTINCT sender, peer, peer_role, reachable FROM (
        SELECT s.sender, p.code AS peer, p.role AS peer_role, p.reachable FROM senders s
        JOIN act p ON s.role = 'S' AND p.role = 'C'
        UNION ALL
        SELECT s.sender, p.code, p.role, p.reachable FROM senders s
        JOIN act p ON s.role = 'C' AND p.role IN ('S', 'R')
                  AND upper(rtrim(p.hostname, ' ')) = upper(rtrim(s.upstream_hostname, ' ')))
    WHERE sender <> peer
)"""

BUILD_ROUTES = f"WITH {_ROUTES} SELECT * FROM routes"


def _route(sender: str, reachable: str = "r.reachable") -> str:
    return f"""CASE
        WHEN c.destination = {sender} OR (coalesce(sn.role = 'S', false) AND coalesce(dn.role = 'R', false)) THEN 'local'
        WHEN r.peer IS NOT NULL AND coalesce({reachable}, false) THEN 'forwarded'
        WHEN r.peer IS NOT NULL THEN 'held'
        ELSE 'unrouted' END"""


def _routed(sender: str, source: str = "changes", reachable: str = "r.reachable") -> str:
    return f"""
    SELECT c.*, {_route(sender, reachable)} AS outcome
    FROM {source} c
    LEFT JOIN sync_nodes sn ON sn.code = {sender}
    LEFT JOIN act dn ON dn.code = c.destination
    LEFT JOIN routes r ON r.sender = {sender} AND r.peer = c.destination"""


ROUTE_CHANGES = f"""WITH {_CHANGES}, {_ROUTES}
SELECT origin, seq, source, destination, outcome FROM ({_routed('c.source')})
"""

SYNC_OUT_PASS = f"""WITH {_CHANGES}, {_ROUTES}
SELECT origin, seq, destination, outcome FROM ({_routed("'00'")})
"""

STREAM_SYNC_OUT = SYNC_OUT_PASS

HELD_BACKLOG = f"""WITH {_CHANGES}, {_ROUTES}
SELECT destination, outcome, count(*) AS count, min(tran_date || ' ' || tran_time) AS oldest
FROM ({_routed("'00'")}) WHERE outcome IN ('held', 'unrouted') GROUP BY destination, outcome
"""

FORWARD_AFTER_RECOVERY = f"""WITH {_CHANGES}, {_ROUTES},
first AS ({_routed("'00'")}),
left_over AS (SELECT * EXCLUDE (outcome) FROM first WHERE outcome <> 'forwarded'),
second AS ({_routed("'00'", "left_over", "true")})
SELECT origin, seq, destination, outcome, 1::BIGINT AS forwarded_in FROM first WHERE outcome = 'forwarded'
UNION ALL
SELECT origin, seq, destination, outcome, CASE WHEN outcome = 'forwarded' THEN 2 END FROM second
"""

ENQUEUE_CHANGES = f"""WITH {_CHANGES}, {_ROUTES}
SELECT destination, origin, seq,
       NOT EXISTS (SELECT 1 FROM delivered_ids d WHERE d.destination = f.destination AND d.origin = f.origin
                                                   AND d.seq = f.seq) AS appended
FROM ({_routed("'00'")}) f WHERE outcome = 'forwarded'
"""

VERIFIED_SYNC_IN = SYNC_IN_PASS.replace(
    "WHERE c.target_range = '1' AND c.error IS NULL AND n.active = '1' AND n.role IN ('S', 'C')",
    "WHERE c.target_range = '1' AND c.error IS NULL AND n.active = '1' AND n.role IN ('S', 'C') "
    "AND c.destination IN (SELECT code FROM (" + VERIFY_NODES + ") GROUP BY code "
    "HAVING bool_or(profile = 'controller' AND status = 'verified') "
    "AND bool_or(profile = 'inbound' AND status = 'verified'))",
)

# ---------------------------------------------------------------------------
# Run log.

WRITE_RUN_LOG = """
SELECT processor, strftime(ts, '%Y-%m-%d') AS log_date, node, pass_id, ts, message, failed FROM run_log
"""

SPLIT_TIMESTAMP = """
SELECT processor, pass_id, ts, strftime(ts, '%Y-%m-%d') AS log_date, strftime(ts, '%H:%M:%S') AS log_time
FROM run_log
"""

ALERT_DIGEST = """
SELECT node, pass_id, min(processor) AS processor, min(ts) AS started, count(*) AS lines,
       string_agg(message, chr(10) ORDER BY ts, message) AS message, bool_or(coalesce(failed, false)) AS failed
FROM (SELECT DISTINCT * FROM run_log) GROUP BY node, pass_id
"""

CATALOG_REFRESH_RUN = REFRESH_SUMMARY

HOT_KEY_REPORT = f"""WITH {_CHANGES},
pend AS (SELECT * FROM changes WHERE target_range = '1' AND error IS NULL
         AND destination IN (SELECT code FROM sync_nodes WHERE active = '1')),
counted AS (SELECT destination, db_name, row_key, count(*) AS changes FROM pend GROUP BY destination, db_name, row_key),
totals AS (SELECT destination, count(*) AS total FROM pend GROUP BY destination)
SELECT destination, "rank", db_name, row_key, changes, share FROM (
    SELECT c.*, row_number() OVER (PARTITION BY destination
                                   ORDER BY changes DESC, db_name ASC NULLS FIRST, row_key ASC NULLS FIRST) AS "rank",
           changes / total AS share
    FROM counted c JOIN totals USING (destination))
WHERE "rank" <= 5
"""

def _assignments(before: str, after: str, always: str = "false") -> str:
    """A map of the columns of ``after`` that differ from ``before`` to their values as text."""
    entry = lambda c: (f"CASE WHEN {always} OR {before}.{c} IS DISTINCT FROM {after}.{c} "
                       f"THEN {{'key': '{c}', 'value': {after}.{c}::VARCHAR}} END")
    return f"map_from_entries(list_filter([{', '.join(map(entry, _VALUE_COLUMNS))}], lambda e: e IS NOT NULL))"


RECONCILE_COPIES = f"""WITH led AS (
    SELECT *, row_number() OVER (PARTITION BY db_name, row_key ORDER BY updated_at DESC, destination) AS place FROM member_rows),
found AS (
    SELECT m.destination, m.db_name, m.row_key, l.destination AS source, {_assignments("m", "l")} AS assignments
    FROM led m JOIN led l USING (db_name, row_key) WHERE l.place = 1 AND m.place > 1)
SELECT * FROM found WHERE cardinality(assignments) > 0
"""

CAPTURE_CHANGES = f"""WITH {_ROUTES},
both_states AS (
    SELECT coalesce(b.destination, a.destination) AS source, coalesce(b.db_name, a.db_name) AS db_name,
           coalesce(b.row_key, a.row_key) AS row_key,
           CASE WHEN b.destination IS NULL THEN 'I' WHEN a.destination IS NULL THEN 'D' ELSE 'U' END AS op,
           CASE WHEN a.destination IS NOT NULL THEN {_assignments("b", "a", "b.destination IS NULL")}
                ELSE MAP {{}} END AS assignments
    FROM member_rows b FULL JOIN member_snapshot a
      ON a.destination = b.destination AND a.db_name = b.db_name AND a.row_key = b.row_key)
SELECT source, peer AS destination, db_name, row_key, op, assignments
FROM both_states JOIN routes ON routes.sender = source WHERE op <> 'U' OR cardinality(assignments) > 0
"""

# Job name -> reference SQL.
BY_JOB = {
    "order_changes": ORDER_CHANGES,
    "pending_changes": PENDING_CHANGES,
    "outbound_changes": OUTBOUND_CHANGES,
    "queue_backlog": QUEUE_BACKLOG,
    "service_window": SERVICE_WINDOW,
    "runnable_changes": RUNNABLE_CHANGES,
    "redelivered_copies": REDELIVERED_COPIES,
    "parked_report": PARKED_REPORT,
    "quarantined_changes": QUARANTINED_CHANGES,
    "read_change_queue": READ_CHANGE_QUEUE,
    "render_statements": RENDER_STATEMENTS,
    "unescape_quotes": UNESCAPE_QUOTES,
    "sanitize_statements": SANITIZE_STATEMENTS,
    "export_statements": EXPORT_STATEMENTS,
    "extract_changes": EXTRACT_CHANGES,
    "classify_changes": CLASSIFY_CHANGES,
    "sync_in_pass": SYNC_IN_PASS,
    "publish_pass": PUBLISH_PASS,
    "node_outcome_counts": NODE_OUTCOME_COUNTS,
    "apply_changes": APPLY_CHANGES,
    "upsert_member_table": UPSERT_MEMBER_TABLE,
    "sync_in_member_copies": SYNC_IN_MEMBER_COPIES,
    "publish_member_copy": PUBLISH_MEMBER_COPY,
    "archive_not_found": ARCHIVE_NOT_FOUND,
    "acknowledge_settled": ACKNOWLEDGE_SETTLED,
    "stream_sync_in": STREAM_SYNC_IN,
    "stream_publish": STREAM_PUBLISH,
    "arrival_batched_sync_in": ARRIVAL_BATCHED_SYNC_IN,
    "verify_nodes": VERIFY_NODES,
    "build_routes": BUILD_ROUTES,
    "route_changes": ROUTE_CHANGES,
    "sync_out_pass": SYNC_OUT_PASS,
    "stream_sync_out": STREAM_SYNC_OUT,
    "held_backlog": HELD_BACKLOG,
    "forward_after_recovery": FORWARD_AFTER_RECOVERY,
    "enqueue_changes": ENQUEUE_CHANGES,
    "verified_sync_in": VERIFIED_SYNC_IN,
    "write_run_log": WRITE_RUN_LOG,
    "split_timestamp": SPLIT_TIMESTAMP,
    "alert_digest": ALERT_DIGEST,
    "hot_key_report": HOT_KEY_REPORT,
    "reconcile_copies": RECONCILE_COPIES,
    "capture_changes": CAPTURE_CHANGES,
}
