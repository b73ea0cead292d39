"""A plain-Python reading of message headers, used to check the Spark extraction row by row."""

import re, base64, datetime
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
DATE = re.compile(r"^(?:[A-Za-z]+,)?[ \t]*(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+(\d{1,2}):(\d{2}):(\d{2})[ \t]+([+-]\d{4}|GMT|UT)(?:[ \t]*\(.*\))?[ \t]*$")
def block(c):
    m = re.search(r"(?:^|\n)\r?\n", c)
    return (c[:m.start()], c[m.end():]) if m else (c, "")
def headers(c):
    b = re.sub(r"\r?\n(?=[ \t])", "", block(c)[0])
    out = []
    for line in b.split("\n"):
        m = re.match(r"^([^: \t\r\n]+):[ \t]*(.*?)\r?$", line, re.S)
        if m: out.append((m.group(1).lower(), m.group(2)))
    return out
def first(hs, n):
    for k, v in hs:
        if k == n: return v
    return None
def entries(v):
    if v is None: return []
    out, cur, q = [], "", False
    for ch in v:
        if ch == '"': q = not q
        if ch == "," and not q: out.append(cur); cur = ""
        else: cur += ch
    out.append(cur)
    return [e.strip(" \t") for e in out]
def dec_word(cs, kind, text):
    cs = cs.lower()
    try:
        raw = base64.b64decode(text, validate=True) if kind.upper() == "B" else re.sub(rb"=([0-9A-Fa-f]{2})", lambda m: bytes([int(m.group(1), 16)]), text.replace("_", " ").encode())
    except Exception:
        return None
    if cs in ("utf-8", "utf8"): return raw.decode("utf-8", "replace")
    if cs in ("iso-8859-1", "latin1", "latin-1"): return raw.decode("latin-1")
    return None
def decode(s):
    def rep(m):
        d = dec_word(m.group(1), m.group(2), m.group(3))
        return m.group(0) if d is None else d
    return re.sub(r"=\?([^?]+)\?([BbQq])\?([^?]*)\?=", rep, s)
def parse_date(v):
    if v is None: return None, None
    m = DATE.match(v)
    if not m: return None, None
    d, mon, y, H, M, S, z = m.groups()
    if mon.capitalize() not in MONTHS: return None, None
    off = 0 if z in ("GMT", "UT") else (1 if z[0] == "+" else -1) * (int(z[1:3]) * 60 + int(z[3:]))
    try:
        local = datetime.datetime(int(y), MONTHS.index(mon.capitalize()) + 1, int(d), int(H), int(M), int(S))
    except ValueError:
        return None, None
    utc = local - datetime.timedelta(minutes=off)
    ms = int((utc - datetime.datetime(1970, 1, 1)).total_seconds()) * 1000
    return ms, local.strftime("%Y-%m-%d")
def extract(fn, c):
    hs = headers(c)
    fr = entries(first(hs, "from"))
    sender = fr[0] if fr and fr[0] != "" else None
    rc = []
    for n in ("to", "cc", "bcc"):
        for e in entries(first(hs, n)):
            if e != "" and e not in rc: rc.append(e)
    ms, day = parse_date(first(hs, "date"))
    subj = first(hs, "subject")
    defects = [l for l, c2 in [("Missing subject", subj is None), ("No or empty recipients!", not rc), ("No or empty FROM field!", sender is None), ("Missing date", ms is None)] if c2]
    return dict(filename=fn, sender=sender or "(no from)", recipients=rc, date=ms, day=day, subject="(no subject)" if subj is None else decode(subj), defects=defects)


def header_defects(c):
    """Structural labels of the header block, judged line by line."""
    lines = [l[:-1] if l.endswith("\r") else l for l in block(c)[0].split("\n")]
    out = []
    if lines and lines[0][:1] in (" ", "\t") and lines[0] != "":
        out.append("FirstHeaderLineIsContinuationDefect")
    if any(l.startswith("From ") for l in lines[1:]):
        out.append("MisplacedEnvelopeHeaderDefect")
    if any(not (re.match(r"^[^: \t\r\n]+:", l) or l[:1] in (" ", "\t") or l == "" or l.startswith("From ")) for l in lines):
        out.append("MissingHeaderBodySeparatorDefect")
    return out
