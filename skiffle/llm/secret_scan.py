"""Secrets in text: known shapes, and strings that a primed compressor finds novel in a sensitive context."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.llm.frames import documents

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 8
#: An access key id has 16 characters or more, a hexadecimal secret 32 or more.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Runs of secret-like characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: Words that make their surroundings sensitive, looked for in the characters before a candidate.
SENSITIVE = re.compile(r"(?ai:pass|pwd|secret|token|key|auth|bearer|credential|private|signature|login)")
SENSITIVE_CHARS = 48
#: Characters on each side of a candidate that the compressor has seen when it meets the candidate.
CONTEXT_CHARS = 400
#: Compressed bytes per character from which a candidate is novel; random strings this short need 0.8 to 1.3,
#: and strings put together from identifiers less than 0.7.
NOVEL_BYTES = 0.75
#: Share of its characters that a name has in common letter triples, at least. Of random strings with 16 characters
#: fewer than 1 in 200 reach it.
NAME_SHARE = 0.6

#: Identifiers and values that surround secrets in code and configuration but are none.
IDENTIFIERS = " ".join(
    """
    0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020-01-01T00:00:00Z 00000000-0000-0000-0000-000000000000
    access_key_id secret_access_key client_secret client_id api_key apikey private_key public_key authorization bearer
    access_token refresh_token session_token csrf_token username password passwd credentials certificate signature
    placeholder example changeme your_key_here undefined null true false localhost 127.0.0.1 http:// https:// .example.com
    import export function return const public static private void string integer boolean config settings environment
    document element container background description application version resource timestamp number
    Authentication Authorization Provider Manager Builder Factory Controller Service Repository Configuration Connection Request Response
    Session Security Context Handler Listener Adapter Template Exception Interface Component Property Attribute Parameter Argument
    Thread Pool Executor Scheduler Database Server Client Network Address Email Message Account Customer Profile Permission Validator
    Validation Collection Iterator String Stream Reader Writer Buffer Parser Format Encoding Default Region Project Program Package Module
    Library Directory Filename Location Current Previous Selected Available Enabled Disabled Required Optional Maximum Minimum
    findBy getBy setBy create update delete remove insert select process validate initialize generate register calculate convert
    DEFAULT REGION APPLICATION NAME CLIENT SECRET ACCESS PRIVATE PUBLIC SERVER DATABASE PASSWORD CERTIFICATE REQUEST BEGIN END CONFIG
    international national ization ational ibilities ability straight forward ness ment ship tion ously ically response responsible
    understanding environment government information communication administration organization recommendation development relationship
    AWS_DEFAULT_REGION AWS_ACCESS_KEY_ID DATABASE_URL kubernetes-dashboard docker-compose XMLHttpRequest HttpServletRequest getServletContext
    handleSubmit onClick Button incoming outgoing practice established characteristic revolutionary ThreadPool deployment production
    system memory kernel device driver module network protocol socket channel thread process signal event queue stack table column
    value field name type class method member object instance reference pointer offset length width height weight color style layout
    page window screen button label image video audio picture graph chart matrix vector point line shape circle square triangle
    read write open close start stop begin finish load save store fetch push pull merge split join search replace match check test
    make take give keep find show hide move copy print parse build compile execute launch install upgrade download upload
    first second third last next previous parent child left right upper lower inner outer front back before after above below
    hour minute month year today date time zone local global shared common simple complex single double multiple partial total
    error warning failure success unknown invalid missing empty broken blocked locked cached pending running waiting stopped
    people company business market product price order payment account history language science nature water energy health school
    thing think through though thought would could should which while where there these those other another every always never
    hydro bio physic chem graph logy metry scope struct spect tract script ject press form port
    user-defined well-known self-contained high-level third-party open-source long-term state-of-the-art
    """.split()
)


_TRIPLES = frozenset(word[k : k + 3] for word in re.findall("[a-z]+", IDENTIFIERS.lower()) for k in range(len(word) - 2))


def reads_as_name(candidate: str) -> bool:
    """Whether a string is made of words, seen or not: most of it lies in letter triples that common identifiers have.

    A compressor gains nothing from such short matches, so it takes a rare word for a random string.
    """
    plain, covered, reached = candidate.lower(), 0, 0
    for k in range(len(plain) - 2):
        if plain[k : k + 3] in _TRIPLES:
            covered += k + 3 - max(k, reached)
            reached = k + 3
    return covered >= NAME_SHARE * sum(map(str.isalnum, plain))


def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False)


def novelty(compressor: zstandard.ZstdCompressor, around: str, candidate: str) -> float:
    """Bytes per character that ``candidate`` adds to its compressed surroundings."""
    around_bytes = around.encode("utf-8", "surrogatepass")
    whole = compressor.compress(around_bytes + candidate.encode())
    return (len(whole) - len(compressor.compress(around_bytes))) / len(candidate)


def find_secrets(text: str | None, compressor: zstandard.ZstdCompressor) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of each secret, in code points, ordered by start and then by kind."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    at = reached = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][0] < end:
            reached = max(reached, known[at][1])
            at += 1
        if reached > start or not SENSITIVE.search(text, max(0, start - SENSITIVE_CHARS), start):
            continue
        around = text[max(0, start - CONTEXT_CHARS) : start] + text[end : end + CONTEXT_CHARS]
        if novelty(compressor, around, m[0]) >= NOVEL_BYTES and not reads_as_name(m[0]):
            found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = _compressor()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        spans = [
            [dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(text.as_py(), compressor)]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "secrets"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``: an array of ``kind, start, end`` in code points.

    ``assign`` is a value given to a password, secret, token or API key,
    ``access`` an access key id, ``hex`` a long hexadecimal number.  ``novel``
    spans touch none of these: they stand close behind a sensitive word, and a
    Zstandard compressor that was primed with common identifiers and has read
    the surrounding text can hardly shorten them, though they don't read as
    names.  Null and empty texts have an
    empty array.  Repeated rows are kept, other columns ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def span_list(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document the number of secrets of each known shape, a digest of these, and all spans."""
    found = scan_secrets(documents(spark, tables_dir))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("secrets", lambda x: x["kind"] != "novel")
    return found.select(
        "doc_id", *counts[:3], F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"), counts[3]
    )
