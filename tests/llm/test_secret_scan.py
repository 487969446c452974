"""Secret scanning on texts whose credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string

from skiffle.llm.secret_scan import IDENTIFIERS, KINDS, _compressor, find_secrets, scan_secrets, span_list


def known_shapes(text):
    """The three known shapes, found with the plain patterns and filtered afterwards."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def test_known_shapes_match_plain_patterns():
    draw = random.Random(11)
    parts = ["Password", "toKen", "toKEN", "secret", "api_key", "apikey", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGHIJ12", "é", "\n"]
    parts += ["0123456789abcdef" * 2, "deadbeef", "x", "short", "longvalue+/=", "."]
    compressor = _compressor()
    for _ in range(3_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert [x for x in find_secrets(text, compressor) if x[0] != "novel"] == known_shapes(text), text


def test_novel_strings_in_sensitive_context():
    """A random value behind a sensitive word is reported; ordinary identifiers, and random values elsewhere, are not."""
    value = "q9ZbX3vLr8Kw2TnYp6Hd"
    compressor = _compressor()
    prose = "The service reads its settings when it starts. " * 5
    assert [x[0] for x in find_secrets(f"{prose} Authorization Bearer {value} and so on", compressor)] == ["novel"]
    assert find_secrets(f"{prose} the serial {value} and so on", compressor) == []
    assert find_secrets(f"{prose} the private access_token_client_id_0123456789", compressor) == []
    assert find_secrets(f"id {value} {prose} login {value} again", compressor) == []


def test_novel_strings_without_digits():
    """Random letters (made up for the test) behind a sensitive word are reported, names put together from common words are not."""
    compressor = _compressor()
    prose = "The service reads its settings when it starts. " * 5
    for value in ("qZbXvLrKwTnYpHdGsJmC", "WvKqRzTbXnGjLfPdHsYm"):
        assert [x[0] for x in find_secrets(f"{prose} Authorization: Bearer {value} and so on", compressor)] == ["novel"], value
    for name in ("responsibilities", "getAuthenticationProvider", "connectionStringBuilder", "AWS_DEFAULT_REGION", "user-defined-function"):
        assert find_secrets(f"{prose} the private key {name} and so on", compressor) == [], name


def test_names_that_the_dictionary_lacks():
    """Rare words, paths and identifiers are no secrets; nearly all random strings (made up for the test) are."""
    compressor = _compressor()
    prose = "The service reads its settings when it starts. " * 5
    novel = lambda value: bool(find_secrets(f"{prose} the private key {value} and so on", compressor))
    names = """photosynthetically thermodynamically microarchitecture kube-system-namespace src/components/Widget/index
        electroencephalogram counterrevolutionary incomprehensible misinterpretation uncharacteristically
        calculateShippingCosts OrderFulfilmentWorker customer_billing_address MAX_UPLOAD_RETRIES infra/terraform/staging/main
        restart-unhealthy-pods""".split()
    assert not any(word in IDENTIFIERS for word in names)
    assert [name for name in names if novel(name)] == []
    draw = random.Random(5)
    for letters in (string.ascii_letters + string.digits, string.ascii_letters, string.ascii_lowercase + "234567"):
        assert sum(novel("".join(draw.choices(letters, k=20))) for _ in range(500)) >= 490, letters


def test_rows(spark):
    text = 'é password = "hunter2hunter2" x'
    rows = [(1, None, "a"), (2, "", "b"), (3, text, "c"), (3, text, "c"), (None, "y " * 100_000 + text, "d")]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string"))
    listed = sorted(found.select("doc_id", span_list(found["secrets"])).collect(), key=str)
    assert [tuple(x) for x in listed] == [(1, ""), (2, ""), (3, "assign:2:28"), (3, "assign:2:28"), (None, "assign:200002:200028")]
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_document_digest(spark, sf_tiny):
    from skiffle.llm.secret_scan import document_secrets

    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    for row in document_secrets(spark, sf_tiny).collect():
        known = known_shapes(texts[row["doc_id"]] or "")
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(x[0] == k for x in known) for k in KINDS[:3]]
        assert row["base_sha256"] == hashlib.sha256(",".join(f"{a}:{b}:{c}" for a, b, c in known).encode()).hexdigest()
