"""A plain sequential model of member-change replay, used as a test oracle.

It walks each destination's changes one at a time with a dictionary of
member rows, the way a database applying the queue would, and shares no
code with the Spark implementation (its tokenizer is hand written).
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

VALUE_COLUMNS = ["name", "grade", "balance", "points", "phone", "email", "note"]


def render(statement, db_name):
    out, i = [], 0
    while i < len(statement):
        if statement.startswith("{{", i):
            out.append("{"); i += 2
        elif statement.startswith("}}", i):
            out.append("}"); i += 2
        elif statement.startswith("{0}", i):
            out.append(db_name or ""); i += 3
        elif statement[i] in "{}":
            return None
        else:
            out.append(statement[i]); i += 1
    return "".join(out)


def tokens(text):
    toks, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch.isspace():
            i += 1
        elif ch == "'":
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == "'":
                    if j + 1 < n and text[j + 1] == "'":
                        buf.append("'"); j += 2; continue
                    break
                buf.append(text[j]); j += 1
            toks.append(("text", "".join(buf))); i = j + 1
        elif ch.isdigit() or (ch == "-" and i + 1 < n and text[i + 1].isdigit()):
            j = i + 1
            while j < n and text[j].isdigit():
                j += 1
            if j + 1 < n and text[j] == "." and text[j + 1].isdigit():
                j += 1
                while j < n and text[j].isdigit():
                    j += 1
            toks.append(("number", text[i:j])); i = j
        elif ch.isascii() and (ch.isalnum() or ch == "_"):
            j = i
            while j < n and text[j].isascii() and (text[j].isalnum() or text[j] == "_"):
                j += 1
            word = text[i:j]
            toks.append(("null", None) if word.upper() == "NULL" else ("word", word)); i = j
        elif ch in "(),=.":
            toks.append(("punct", ch)); i += 1
        else:
            return None
    return toks


def _literal(t):
    return t[0] in ("text", "number", "null")


def parse(text):
    """(table, op, key, {col: (kind, value)}) or None when not a single-row change."""
    t = tokens(text)
    if not t:
        return None

    def word(k, w=None):
        return k < len(t) and t[k][0] == "word" and (w is None or t[k][1].upper() == w)

    def punct(k, p):
        return k < len(t) and t[k] == ("punct", p)

    def target(k):
        if word(k) and punct(k + 1, "."):
            k += 1
        if not punct(k, ".") or not word(k + 1):
            return None, k
        return t[k + 1][1].lower(), k + 2

    if word(0, "INSERT") and word(1, "INTO"):
        table, k = target(2)
        if table is None or not punct(k, "("):
            return None
        k += 1; cols = []
        while True:
            if not word(k):
                return None
            cols.append(t[k][1].lower()); k += 1
            if punct(k, ","):
                k += 1; continue
            if punct(k, ")"):
                k += 1; break
            return None
        if not (word(k, "VALUES") and punct(k + 1, "(")):
            return None
        k += 2; vals = []
        while True:
            if k >= len(t) or not _literal(t[k]):
                return None
            vals.append(t[k]); k += 1
            if punct(k, ","):
                k += 1; continue
            if punct(k, ")"):
                k += 1; break
            return None
        if k != len(t) or len(cols) != len(vals) or cols.count("id") != 1:
            return None
        pairs = dict()
        for c, v in zip(cols, vals):
            if c != "id":
                if c in pairs:
                    return None
                pairs[c] = v
        key = vals[cols.index("id")]
        if key[0] == "null":
            return None
        return table, "I", key[1], pairs
    if word(0, "UPDATE"):
        table, k = target(1)
        if table is None or not word(k, "SET"):
            return None
        k += 1; pairs = {}
        while True:
            if not (word(k) and punct(k + 1, "=") and k + 2 < len(t) and _literal(t[k + 2])):
                return None
            c = t[k][1].lower()
            if c in pairs:
                return None
            pairs[c] = t[k + 2]; k += 3
            if punct(k, ","):
                k += 1; continue
            break
        if not (word(k, "WHERE") and word(k + 1, "ID") and punct(k + 2, "=") and k + 3 == len(t) - 1
                and _literal(t[k + 3]) and t[k + 3][0] != "null"):
            return None
        return table, "U", t[k + 3][1], pairs
    if word(0, "DELETE") and word(1, "FROM"):
        table, k = target(2)
        if table is None:
            return None
        if not (word(k, "WHERE") and word(k + 1, "ID") and punct(k + 2, "=") and k + 3 == len(t) - 1
                and _literal(t[k + 3]) and t[k + 3][0] != "null"):
            return None
        return table, "D", t[k + 3][1], {}
    return None


def _convert(col, lit):
    kind, value = lit
    if col not in VALUE_COLUMNS:
        return False, None
    if kind == "null":
        return True, None
    if col == "balance":
        if kind != "number":
            return False, None
        try:
            d = Decimal(value).quantize(Decimal("0.01"))
        except InvalidOperation:
            return False, None
        if abs(d) >= Decimal("1e10"):
            return False, None
        return True, d
    if col == "points":
        if kind != "number" or "." in value or not (-2**63 <= int(value) < 2**63):
            return False, None
        return True, int(value)
    if col in VALUE_COLUMNS:
        return True, value
    return False, None


def replay(changes, members, rewrite=None):
    """Sequential replay.

    ``changes``: iterable of dicts with origin, seq, destination, db_name,
    row_key, statement, tran_date, tran_time (already pending and distinct).
    ``members``: dict key -> row dict.  Returns (outcomes, members_after),
    outcomes a dict seq -> (row_key, outcome).
    """
    rows = {k: dict(v) for k, v in members.items()}
    present = set(rows)
    outcomes = {}
    order = sorted(changes, key=lambda c: (c["tran_date"], c["tran_time"], c["origin"], c["seq"]))
    for ch in order:
        text = render(ch["statement"], ch["db_name"])
        if text is not None and rewrite is not None:
            text = rewrite(ch, text)
        parsed = parse(text) if text is not None else None
        if parsed is None:
            outcomes[ch["seq"]] = (ch["row_key"], "error"); continue
        table, op, key_text, pairs = parsed
        converted, ok = {}, table == "member" and ch["db_name"] is not None
        for c, lit in pairs.items():
            good, v = _convert(c, lit)
            ok = ok and good
            converted[c] = v
        if not ok:
            outcomes[ch["seq"]] = (key_text, "error"); continue
        key = (ch["destination"], ch["db_name"], key_text)
        exists = key in present
        if op == "I":
            if exists:
                outcomes[ch["seq"]] = (key_text, "error"); continue
            present.add(key)
            rows[key] = {c: converted.get(c) for c in VALUE_COLUMNS}
        elif not exists:
            outcomes[ch["seq"]] = (key_text, "not_found")
            continue
        elif op == "U":
            rows[key].update(converted)
        else:
            present.discard(key); rows.pop(key, None)
        outcomes[ch["seq"]] = (key_text, "applied")
    return outcomes, rows
