"""Secrets in made-up texts; none of these values opens anything."""

import hashlib
import re

from etalens.llm.secret_scan import find_secrets, secret_digest

RANDOM = "q9Zk3LxT0vB7mWc2RfYh8NsE5u"
TEXTS = {
    1: f'the é token = "abc12345" and PASSWORD:hunter22 but secret: short and {RANDOM}',
    2: "AKIA" + "Q7" * 8 + " AKIA12 " + "ab12" * 6 + " " + "ab12" * 5,
    3: None,
    4: "",
    5: "getUserAccountByIdentifier my-long-url-slug-2020-final 4111-1111-1111-1111-9999 " + "0A1B2C3D" * 5,
    6: "sha256-" + RANDOM * 2 + " 123e4567-e89b-12d3-a456-426614174000 x" + RANDOM + "y " * 50_000,
    7: "password: token: abcdefgh",
    8: f"api_key='{RANDOM}' apikey {RANDOM}{RANDOM}",
    9: "Rechtsschutzversicherungsgesellschaften, thanthionthiontionthionth",
}


def _plain(text):
    """The known forms by a direct reading of their rules."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, "assign", m.end())] if len(m[2]) >= 6 else []
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_forms_match_their_rules_and_random_strings_are_added(spark):
    docs = spark.createDataFrame([(k, x, "kept") for k, x in [*TEXTS.items(), (1, TEXTS[1])]], "doc_id bigint, text string, secrets string")
    rows = secret_digest(find_secrets(docs)).collect()
    assert len(rows) == len(TEXTS) + 1
    added = {}
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        plain = _plain(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in plain)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(p[0] == k for p in plain) for k in ("assign", "access", "hex")]
        spans = [s.split(":") for s in r["spans"].split(",") if s]
        assert [(k, int(a), int(b)) for k, a, b in spans if k != "random"] == plain
        added[r["doc_id"]] = [text[int(a) : int(b)] for k, a, b in spans if k == "random"]
    assert added == {1: [RANDOM], 2: [], 3: [], 4: [], 5: [], 6: ["x" + RANDOM + "y"], 7: [], 8: [RANDOM * 2], 9: []}


def test_an_empty_table_gives_no_rows(spark):
    assert secret_digest(find_secrets(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
