"""Find personal data by expanding anchors.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs,
digits, URL schemes, words that announce an identifier or a secret, and the
beginnings that some services give their keys.  A parser for each
kind then expands its anchor to both sides and validates what it finds.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.rowwise import with_text_columns

#: In the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("account", "credential", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[0-9]+")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[ :#=]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?: ?(?:no|number|nr))?[.:# =]{1,3}([0-9][0-9-]{5,17}[0-9])(?![0-9])", re.I)
USERINFO = re.compile(r"[A-Za-z0-9._~%-]+:[^\s/@]+@(?=[A-Za-z0-9-])")
ACCOUNT_CUES = ("account", "Account", "acct", "Acct", "konto", "Konto", "cuenta", "Cuenta", "compte", "Compte")
#: What names a secret, and what a name may continue with before its value: ``token_2 = "..."``.
SECRET_CUES = ("token", "secret", "password", "passwd", "pwd", "api_key", "api-key", "apikey", "api key", "access_key", "private_key")
SECRET = re.compile(r"""[A-Za-z0-9_-]{0,20}["']?[ \t]{0,3}(?:=>?|:=?)[ \t]{0,3}["']?([A-Za-z0-9+/_.~$!%^&*=-]{8,512})""")
#: Keys that show what they are by how they begin.
KEY_FORMS = {
    "AKIA": re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"),
    "ghp_": re.compile(r"ghp_[0-9A-Za-z]{36}"),
    "xoxb-": re.compile(r"xoxb-[0-9A-Za-z-]{20,200}"),
    "sk_live_": re.compile(r"sk_live_[0-9A-Za-z]{16,200}"),
    "eyJ": re.compile(r"eyJ[0-9A-Za-z_-]{8,4096}\.[0-9A-Za-z_-]{8,4096}\.[0-9A-Za-z_-]{8,1024}"),
    "-----BEGIN ": re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[0-9A-Za-z+/=\s]{0,20000}(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((d, "digit") for d in "0123456789"),
                       *((cue, "account") for cue in ACCOUNT_CUES), ("IBAN", "iban"), ("iban", "iban"),
                       *((form, "secret") for cue in SECRET_CUES for form in (cue, cue.capitalize(), cue.upper())),
                       *((beginning, "key") for beginning in KEY_FORMS)]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _iban_valid(value: str) -> bool:
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _is_secret(value: str) -> bool:
    """True for a value that is no plain word or number."""
    return bool(DIGIT.search(value) and LETTER.search(value))


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in code points."""
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in (*BASE_KINDS, *EXTRA_KINDS)}
    free = dict.fromkeys(spans, 0)  # where each kind may start its next match
    for last, (cue, width) in anchors.iter(text):
        at = last - width + 1
        if cue == "digit":
            if at >= free["ip"] and (m := FOUR_PARTS.match(text, at)):
                free["ip"] = m.end()
                parts = [p.lstrip("0") for p in m[0].split(".")]
                if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                    spans["ip"].append(m.span())
            elif at >= free["ip"]:  # nor does a match start at this number's other digits
                free["ip"] = NUMBER.match(text, at).end()
            if at >= free["card"] and (m := DIGIT_RUN.match(text, at)):
                free["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    spans["card"].append(m.span())
        elif cue == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                free["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif cue == "plus":
            if at >= free["phone"] and (m := DIALLED.match(text, at)):
                free["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif cue == "scheme":
            if m := USERINFO.match(text, last + 1):
                spans["credential"].append((m.start(), m.end() - 1))
        elif cue == "account":
            if m := ACCOUNT.match(text, last + 1):
                spans["account"].append(m.span(1))
        elif cue == "secret":
            if at >= free["secret"] and (m := SECRET.match(text, last + 1)) and _is_secret(m[1]):
                free["secret"] = m.end()
                spans["secret"].append(m.span(1))
        elif cue == "key":
            inside_word = at > 0 and text[at - 1].isalnum()
            if not inside_word and at >= free["secret"] and (m := KEY_FORMS[text[at:last + 1]].match(text, at)):
                free["secret"] = m.end()
                spans["secret"].append(m.span())
        elif m := IBAN.match(text, last + 1):
            if _iban_valid(m[1].replace(" ", "")):
                spans["account"].append(m.span(1))
    return [(kind, *span) for kind, found in spans.items() for span in sorted({*found})]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: an array of (kind, start, stop) in code points, stop exclusive.

    Kinds are email, ip, card, phone, account (bank accounts after a cue word),
    credential (user and password in a URL) and secret (keys, tokens and passwords).  A null or empty text has no
    spans.  Rows are handled one by one, so repeated rows get equal results and
    an empty table an empty one; a column named ``personal_data`` is replaced.
    """

    def start():
        anchors = _anchors()
        spans = lambda t: [{"kind": k, "start": a, "stop": b} for k, a, b in find_spans(t, anchors)]
        return lambda texts: ([spans(t) for t in texts],)

    return with_text_columns(docs, text, {"personal_data": "array<struct<kind:string,start:int,stop:int>>"}, start)


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the first four kinds and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"), *map(count, EXTRA_KINDS))
